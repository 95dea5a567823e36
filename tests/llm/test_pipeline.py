"""End-to-end tests that each stage's output propagates through the pipeline and that edge cases cause no failures."""

import hashlib
from collections import Counter

import corpus_pipeline
from filedocket.llm.documents import read
from filedocket.llm.texts import set_default_arrow_batch_size
from filedocket.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    texts_of,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.llm.test_toxicity import EXAMPLE_LABELS, EXAMPLES
from tests.support import create_session


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = "\nmade up\nfooter of\nthree lines"
    single_line_text = generate_text(20, 200).replace("\n", " ")
    injected_rows = [
        (10, f"first{footer}"),
        (11, f"second{footer}"),
        (12, footer),
        (13, single_line_text),
        (14, f"{single_line_text} more"),
    ]
    data_dir = write_corpus(
        tmp_path,
        [*EDGE_CASE_ROWS, *injected_rows, *[(*row, "web") for row in EXAMPLES]],
        EXAMPLE_LABELS,
    )
    docs, stage_outputs = with_conflicting_columns(read(spark, data_dir)), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs)
    filtered, line_deduped, doc_deduped, mixed = map(texts_of, stage_outputs[:-1])

    assert filtered == Counter(
        [*EDGE_CASE_ROWS, *injected_rows, *[row for row in EXAMPLES if row[0] % 4]]
    )
    assert [row for row in injected_rows if row not in line_deduped] == injected_rows[
        1:3
    ]
    assert (11, "second") in line_deduped
    assert (
        {(14, injected_rows[4][1]), (4, "one")}
        <= set(line_deduped - doc_deduped)
        <= {*injected_rows[4:], *EDGE_CASE_ROWS}
    )
    assert (
        not doc_deduped - line_deduped
        and injected_rows[3] in doc_deduped
        and doc_deduped[4, "one"] == 1
    )
    assert (
        set(mixed) <= set(doc_deduped)
        and set(mixed.values()) <= {1, 2}
        and 2 in mixed.values()
    )
    assert all(split_words(text) for _, text in mixed)
    assert Counter(
        (row.doc_id, row.decoded_sha256) for row in docs.drop("token_ids").collect()
    ) == Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in mixed.elements()
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (tokens.columns, tokens.collect()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded_sha256"],
        [],
    )


def test_sets_default_arrow_batch_size_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    sessions = [create_session(spark, {}), create_session(spark, {config_key: "100m"})]
    for session in sessions:
        set_default_arrow_batch_size(session)
    assert [session.conf.get(config_key) for session in sessions] == [
        str(4 << 20),
        "100m",
    ]
