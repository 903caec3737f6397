from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text(50, 15)


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "kept", "masked", "length"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_documents_df(spark, [(1, QUESTION)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_packed_tokens_reflect_filtering_and_redaction(spark, tmp_path):
    clean_text = generate_text(1, 200)
    german_text = generate_text(2, 200, "de")
    rows = [
        (1, clean_text, "en"),
        (2, clean_text, "en"),
        (3, replace_random_words(clean_text, 3, 2), "en"),
        (4, german_text, "de"),
        (5, f"{generate_text(5, 80)} {QUESTION}", "en"),
        # Synthetic email address.
        (6, f"{generate_text(6, 80)} jane [at] example [dot] com", None),
        *[row for row in EDGE_CASE_ROWS if row[0] not in (904, 905, 908, 909)],
    ]
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))

    ids_by_doc = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == {
        1: clean_text,
        4: german_text,
        6: f"{generate_text(6, 80)} [EMAIL]",
        906: generate_text(906, 30),
        907: generate_text(907, 30_000),
        None: generate_text(910, 20),
    }


def test_empty_corpus_preserves_schema_through_filter_stages(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered_dfs, packed_df = [
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes and not df.collect() for df in filtered_dfs)
    assert not packed_df.collect()
