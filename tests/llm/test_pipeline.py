import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from homeledger.llm.pieces import Vocabulary
from homeledger.llm.segmentation import decode
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text, check_rows_equal
from tests.llm.test_toxicity import generate_labeled_text

FOOTER = "Subscribe to our newsletter for more stories like this"
BENCHMARK_ITEM = "which of these ten words was leaked into the corpus first"


def write_input_tables(data_dir, rows, toxic_ids) -> str:
    doc_ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    extra_column_names = (
        *CONFLICTING_COLUMNS,
        "contaminated",
        "kept_text",
        "others",
        "others.n_chars",
    )
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in extra_column_names
    }
    lengths = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    pq.write_table(
        pa.table(
            {"doc_id": doc_ids, "text": texts, "n_chars": lengths, **extra_columns}
        ),
        data_dir / "documents.parquet",
    )
    labels = pa.array([int(doc_id in toxic_ids) for doc_id, _ in rows], pa.int32())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": labels}), data_dir / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_stages_transform_documents_and_preserve_schema(spark, tmp_path):
    toxic_ids = set(range(0, 300, 6))
    clean_texts = {
        seed: generate_labeled_text(seed, False)
        for seed in range(300)
        if seed not in toxic_ids
    }
    clean_texts |= {400: None, None: generate_text(400, 9000)}
    texts_with_footer = {
        seed: f"{clean_texts[seed]}\n{FOOTER}" for seed in (1, 2, 3, 4, 5)
    }
    duplicates = [(401, clean_texts[1].upper()), (402, ""), (7, clean_texts[7])]
    rows = [
        *(clean_texts | texts_with_footer).items(),
        *((seed, generate_labeled_text(seed, True)) for seed in toxic_ids),
        *duplicates,
        (403, f"So, {BENCHMARK_ITEM}?"),
    ]
    data_dir = write_input_tables(tmp_path, rows, toxic_ids)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    excess_row_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        assert (
            output_df := spark.read.parquet(f"{data_dir}/{name}")
        ).schema == docs_df.schema
        docs_df = output_df
        excess_row_counts.append(docs_df.count() - len(clean_texts))
    assert excess_row_counts == [4, 4, 1, 0]
    expected_texts = clean_texts | {5: texts_with_footer[5]}
    expected = [
        (doc_id, text, text and len(text), "extra", "extra", "extra")
        for doc_id, text in expected_texts.items()
    ]
    assert check_rows_equal(
        docs_df,
        expected,
        "doc_id",
        "text",
        "n_chars",
        "others",
        "`others.n_chars`",
        "contaminated",
    )
    decoded_df = decode(
        corpus_pipeline.encode(spark, docs_df, data_dir).filter("sample = 0"),
        Vocabulary.load(),
    )
    assert check_rows_equal(
        decoded_df,
        [(doc_id, text or "") for doc_id, text in expected_texts.items()],
        "doc_id",
        "text",
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, [], set())).collect()
        == []
    )
