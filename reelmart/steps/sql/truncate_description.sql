-- uses: item_fields
SELECT response_id, item_no, left(sent_text, 250) AS video_description,
    length(sent_text)::INT AS sent_length
FROM item_fields
WHERE source = 'video' AND field_path = 'snippet.description'
