import math
from collections import defaultdict

import pytest

from reelmart.reports.estimates import approx_topic_reach, approx_view_quantiles
from tests.tables import collect_sorted_rows, run_sql, write_tables


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_reach_is_within_five_percent_of_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact_counts = run_sql(
        folder,
        """SELECT query_text, count(*), count(DISTINCT video_id), count(DISTINCT channel_id)
        FROM search_candidates WHERE kind = 'video' GROUP BY ROLLUP (query_text)""",
    )
    assert collect_sorted_rows(approx_topic_reach(spark, folder)) == [
        (
            topic,
            row_count,
            pytest.approx(video_count, rel=0.05),
            pytest.approx(channel_count, rel=0.05),
        )
        for topic, row_count, video_count, channel_count in collect_sorted_rows(
            exact_counts
        )
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    languages = [None] * 30_000 + ["en"] * 7 + ["EN"] * 2 + [""]
    videos = [
        {
            "row_id": n,
            "batch_id": 1,
            "video_id": str(n),
            "default_audio_language": language,
            "viewcount": (n * 7919 % 30_011) ** 2 if n else None,
        }
        for n, language in enumerate(languages)
    ]
    views_by_language = defaultdict(list)
    for video in videos[1:]:
        views_by_language[video["default_audio_language"]].append(video["viewcount"])

    result = collect_sorted_rows(
        approx_view_quantiles(spark, write_tables(tmp_path, staged_videos=videos))
    )
    assert {row[0]: row[1] for row in result} == {
        key: len(views) for key, views in views_by_language.items()
    }
    for language, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert (
                estimate in sorted(views_by_language[language])[min_rank - 1 : max_rank]
            )
