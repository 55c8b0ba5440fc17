"""Test models and heuristics using holdout accuracy, synthetic ground truth or invariants."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmart.models.language import leave_one_out_bayes, predict_missing_language
from reelmart.models.recommendations import recommend_topics_to_channels
from reelmart.models.regression import expected_views_model, fit_least_squares
from reelmart.models.segments import segment_channels
from reelmart.models.themes import discover_video_themes
from reelmart.networks.tags import tag_communities
from reelmart.networks.topics import minimal_topic_cover
from reelmart.plain_sql import statement
from tests.plans import plans_of_writes
from tests.tables import collect_sorted_rows, run_sql, write_tables

SUBJECTS = ("tea", "ski", "jazz")

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def three_subjects(tmp_path_factory):
    """Write videos on three subjects sharing filler text and one tag, plus one with no text."""
    rng = random.Random(3)
    videos = [
        {
            "video_id": f"{subject} {n}",
            "video_title": f"the best {subject}{rng.randrange(8)}",
            "video_description": "and here is what we think of it",
            "tags": ["new", f"rare{subject}{n}"]
            + [f"{subject}{i}" for i in rng.sample(range(8), 4)],
        }
        for subject in SUBJECTS
        for n in range(60)
    ] + [{"video_id": "blank"}]
    rows = [{**video, "row_id": n, "batch_id": 1} for n, video in enumerate(videos)]
    return write_tables(tmp_path_factory.mktemp("subjects"), staged_videos=rows)


def test_leave_one_out_bayes_has_no_label_leakage(spark):
    def predict(rows):
        documents_df = spark.createDataFrame(
            rows, "id int, label string, words array<string>"
        )
        return [
            prediction
            for _, _, prediction in collect_sorted_rows(
                leave_one_out_bayes(documents_df)
            )
        ]

    assert predict([(1, None, ["a"])]) == [None]
    assert predict([(1, "en", ["a"]), (2, None, [])]) == [None, "en"]
    assert predict([(1, "en", ["a"]), (2, "de", ["b"]), (3, None, ["b"])]) == [
        "de",
        "en",
        "de",
    ]
    training_rows = [
        (2, "en", ["a", "b"]),
        (3, "en", []),
        (4, "de", ["b", "c"]),
        (5, "ru", ["d"]),
    ]
    for words in (["a", "c"], ["b"], ["own", "d"], []):
        assert (
            len(
                {
                    predict([(1, label, words), *training_rows])[0]
                    for label in (None, "de")
                }
            )
            == 1
        )


def test_least_squares_handles_constant_and_collinear_features(spark):
    df = spark.range(20).selectExpr(
        "ln(id + 1) x", "3 * ln(id + 1) x3", "0.1d c", "2 * x + 5 y"
    )
    fitted_df = df.select("y", fit_least_squares(df, "y", ["x", "x3", "c"]))
    assert all(
        prediction == pytest.approx(target)
        for target, prediction in collect_sorted_rows(fitted_df)
    )


def test_segments_are_compact_and_ordered_by_audience(spark, sample_dir):
    channels = collect_sorted_rows(segment_channels(spark, sample_dir))
    points = np.array([row[1:3] for row in channels])
    segments = np.array([row[3] for row in channels])
    assert set(segments) == {1, 2, 3, 4}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == segments).mean() >= 0.95
    assert ((points - centroids[segments - 1]) ** 2).sum() <= len(points) * points.var(
        axis=0
    ).sum() / 2
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_fewer_points_than_segments(spark, tmp_path):
    subscriber_counts = {"a": 5, "b": 5, "c": None, "d": -1}
    channels = [
        {
            "row_id": n,
            "batch_id": 1,
            "channel_id": channel_id,
            "subscriber_count": count,
            "video_count": 0,
        }
        for n, (channel_id, count) in enumerate(subscriber_counts.items())
    ]
    segments_df = segment_channels(
        spark, write_tables(tmp_path, staged_channels=channels)
    )
    assert collect_sorted_rows(segments_df.select("channel_id", "segment_no")) == [
        ("a", 1),
        ("b", 1),
    ]


def split_train_test_links(folder):
    links = collect_sorted_rows(run_sql(folder, statement("channel_topic_links")))
    train_links = {
        (channel, topic) for channel, topic, held_out in links if not held_out
    }
    return train_links, {(channel, topic) for channel, topic, _ in links} - train_links


@parametrize_datasets
def test_chosen_topics_cover_all_videos_without_redundancy(spark, folder):
    pairs = collect_sorted_rows(run_sql(folder, statement("pairs")))
    videos_by_topic = defaultdict(set)
    for topic, video in pairs:
        videos_by_topic[topic].add(video)
    topic_counts = Counter(video for _, video in pairs)
    result = collect_sorted_rows(minimal_topic_cover(spark, folder))
    assert [row[:3] for row in result] == [
        (topic, len(videos), any(topic_counts[video] == 1 for video in videos))
        for topic, videos in sorted(videos_by_topic.items())
    ]
    chosen_video_sets = [
        videos_by_topic[topic] for topic, _, _, is_chosen in result if is_chosen
    ]
    coverage_counts = Counter(video for videos in chosen_video_sets for video in videos)
    assert set(coverage_counts) == set(topic_counts)
    assert all(
        any(coverage_counts[video] == 1 for video in videos)
        for videos in chosen_video_sets
    )


def test_tag_communities_match_ground_truth_subjects(spark, three_subjects):
    tags = collect_sorted_rows(tag_communities(spark, three_subjects))
    assert len(tags) == 3 * (8 + 60) + 1
    communities = [
        {community for tag, _, community, _ in tags if subject in tag}
        for subject in SUBJECTS
    ]
    assert [len(labels) for labels in communities] == [1, 1, 1] and len(
        set.union(*communities)
    ) == 3
    assert Counter(community for _, _, community, _ in tags) == {
        community: size for _, _, community, size in tags
    }


def test_themes_match_ground_truth_subjects(spark, three_subjects):
    mixtures = defaultdict(list)
    for video, _, share, label in collect_sorted_rows(
        discover_video_themes(spark, three_subjects, themes=3)
    ):
        mixtures[video].append((share, label))
    assert all(
        sum(share for share, _ in mixture) == pytest.approx(1)
        for mixture in mixtures.values()
    )
    assert len({share for share, _ in mixtures.pop("blank")}) == 1
    assert all(
        max(mixture)[1].count(video.split()[0]) >= 6
        for video, mixture in mixtures.items()
    )


def test_discovers_themes_present_only_in_titles(spark, tmp_path):
    rng, videos = random.Random(4), []
    for row_id in range(180):
        subject = SUBJECTS[row_id % 3]
        keywords = [f"{subject}{n}" for n in rng.sample(range(8), 4)]
        title_words, tags = ([], keywords) if subject == "tea" else (keywords, None)
        text_fields = {
            "video_title": " ".join(["the best", *title_words]),
            "tags": tags,
        }
        videos.append(
            {
                "video_id": f"{subject} {row_id}",
                "row_id": row_id,
                "batch_id": 1,
                **text_fields,
            }
        )
    shares_df = discover_video_themes(
        spark, write_tables(tmp_path, staged_videos=videos), themes=3
    )
    dominant_themes = collect_sorted_rows(
        shares_df.filter("share > 0.8").select("video_id", "theme_words")
    )
    assert len(dominant_themes) == 180
    assert all(label.count(video.split()[0]) == 8 for video, label in dominant_themes)


def test_theme_iterations_shuffle_only_rare_words_and_preserve_results(
    spark, three_subjects, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def fit():
        with plans_of_writes() as plans:
            shares = collect_sorted_rows(
                discover_video_themes(spark, three_subjects, themes=3)
            )
        iteration_plans = "\n".join(plan for plan in plans if "chance#" in plan)
        return shares, set(re.findall(r"(\w+)Join .*\bword", iteration_plans))

    shares, join_strategies = fit()
    assert join_strategies == {"BroadcastHash"}
    monkeypatch.setattr("reelmart.models.themes._BROADCAST_RATES", 3 * 20)
    assert fit() == (
        [pytest.approx(row) for row in shares],
        {"BroadcastHash", "SortMerge"},
    )
