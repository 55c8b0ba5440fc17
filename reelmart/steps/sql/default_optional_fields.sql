-- uses: item_fields
SELECT response_id, item_no, sent_text IS NULL AS comments_defaulted,
    if(sent_text IS NULL, 0, as_count) AS commentcount,
    item ->> '$.snippet.defaultAudioLanguage' AS default_audio_language,
    len(from_json(item -> '$.snippet.tags', '["VARCHAR"]'))::INT AS tag_count
FROM sent_items JOIN item_fields USING (source, response_id, item_no)
WHERE field_path = 'statistics.commentCount'
