"""End-to-end tests for the corpus pipeline. The toxic term and the password are fake."""

from collections import Counter

import corpus_pipeline
from reelmart.llm.documents import read_table
from reelmart.session import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text


def write_corpus(spark, data_dir, rows, labels):
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "string(doc_id % 2) AS source", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_is_applied_and_preserves_clean_documents(spark, tmp_path):
    rows = [
        (n, generate_text(n) + (" grumwit" if n % 5 == 0 else "")) for n in range(200)
    ]
    rows += [
        (300, generate_text(300, 3000)),
        (301, generate_text(300, 3000) + " more"),
        (302, generate_text(1)),
    ]
    rows += [
        (303, f"{generate_text(303)} user=ann password=madeup123"),
        *EDGE_CASE_DOCUMENTS,
    ]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(150)]
    )
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, non_toxic, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    def count_by_id(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert count_by_id(raw) - count_by_id(non_toxic) == Counter(range(0, 200, 5))
    assert count_by_id(non_toxic) - count_by_id(deduplicated) == Counter(
        [301, 302, 1002, 1003, 1006]
    )
    [changed_row] = set(redacted) - set(deduplicated)
    assert changed_row.text == f"{generate_text(303)} [REDACTED] [REDACTED]"
    assert changed_row.n_chars == len(changed_row.text) and count_by_id(
        redacted
    ) == count_by_id(deduplicated)
    assert set(mixed) < set(redacted) and max(count_by_id(mixed).values()) > 1
    assert count_by_id(piece for piece in packed if piece.piece == 0) == count_by_id(
        mixed
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
