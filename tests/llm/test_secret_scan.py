"""All credentials in these tests are fake and randomly generated."""

import random
import string

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tillwise.llm.secret_scan import (
    CONTEXT_CHARS,
    Forest,
    find_candidates,
    redact_secrets,
    scan_secrets,
    train_forest,
)
from tillwise.session import create_local_frame

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_fake_key(
    seed: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    rng = random.Random(seed)
    return "7" + "".join(rng.choices(alphabet, k=rng.randint(23, 39)))


def make_findings(seeds):
    """Yield labelled secrets and false positives that differ from them only in context, path or value format."""
    for seed in seeds:
        digest = generate_fake_key(seed, "0123456789abcdef")
        words = generate_text(seed, 4)
        placeholder = "".join(
            random.Random(seed).sample(
                ["Your", "Secret", "Token", "Here", "Example", "Client", "Key"], 5
            )
        )
        yield generate_fake_key(
            seed
        ), f'{words} api_key = "', f'" {words}', "app/main.py", True
        yield digest, f"{words} token: ", f" {words}", None, True
        yield digest, f"{words} commit: ", f" {words}", None, False
        yield generate_fake_key(
            seed
        ), f'{words} api_key = "', f'" {words}', "tests/main.py", False
        yield placeholder, f'{words} api_key = "', f'" {words}', "app/main.py", False


@pytest.fixture(scope="module")
def forest(spark):
    edge_case_rows = [
        (None, None, None, None, True),
        ("", None, None, None, False),
        ("x", "", "", "", None),
    ]
    return train_forest(
        create_local_frame(
            spark, [*make_findings(range(120)), *edge_case_rows], FINDINGS_SCHEMA
        ),
        trees=15,
    )


def make_documents_with_source(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumn("source", lit("app/main.py"))


def test_classifies_held_out_findings_without_udfs(spark, forest):
    rows = list(make_findings(range(500, 560)))
    doc_rows = [
        (doc_id, before + value + after, path)
        for doc_id, (value, before, after, path, _) in enumerate(rows)
    ]
    scanned_df = scan_secrets(
        create_local_frame(spark, doc_rows, "doc_id long, text string, source string"),
        forest,
    )
    predictions = collect_by_id(scanned_df, "is_secret")
    assert sum(
        predictions[doc_id] == row[-1] for doc_id, row in enumerate(rows)
    ) >= 0.98 * len(rows)
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas", "UDF"))


def test_finds_candidates_at_correct_offsets(spark):
    key = generate_fake_key(1)
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{key}\n-----END RSA PRIVATE KEY-----"
    expected = {
        f"🙂\x01 é {key} and {key}.": [key, key],
        f'pwd = "p@ss:word!" db://user:swordfish@host KEY={key}==': [
            "p@ss:word!",
            "swordfish",
            f"{key}==",
        ],
        f"{pem_block}\n{key}.{key}.{key}": [pem_block, f"{key}.{key}.{key}"],
        f"{generate_text(1, 100_000)} {key}": [key],
        "Donaudampfschifffahrtsgesellschaft at http://example.org": [],
    }
    texts = [*expected, *EDGE_CASE_TEXTS]
    candidates = sorted(
        find_candidates(make_documents_with_source(spark, texts))
        .select("doc_id", "start", "value")
        .collect()
    )
    assert [(row.doc_id, row.value) for row in candidates] == [
        (doc_id, value)
        for doc_id, values in enumerate(expected.values())
        for value in values
    ]
    assert all(
        texts[doc_id][start : start + len(value)] == value
        for doc_id, start, value in candidates
    )


def test_finds_uppercase_keys_and_values_after_whitespace_or_arrow(spark):
    key = "AKIA" + generate_fake_key(2, string.ascii_uppercase)[1:17]
    password = generate_fake_key(3)[:9]
    pem_block = f"-----BEGIN PRIVATE KEY-----\n{generate_fake_key(4)}\n-----END PRIVATE KEY-----"
    prefixes = [
        "pwd:  ",
        "pwd =\t",
        "pwd => ",
        "pwd=>",
        "'pwd' => '",
        'pwd = \t "',
        "pwd =" + " " * 300,
    ]
    cases = [
        ("use ", key),
        ("", key),
        *((prefix, value) for prefix in prefixes for value in (password, pem_block)),
    ]
    candidates_df = find_candidates(
        make_documents_with_source(
            spark, [f"{prefix}{value} IN PLAIN CAPITALS" for prefix, value in cases]
        )
    )
    assert collect_by_id(candidates_df, "start", "value") == {
        doc_id: (len(prefix), value) for doc_id, (prefix, value) in enumerate(cases)
    }


def test_context_includes_adjacent_candidates(spark):
    text = " ".join(
        f"DATABASEPASSWORD={generate_fake_key(seed)[:9]}" for seed in range(12)
    )
    candidates = find_candidates(make_documents_with_source(spark, [text])).collect()
    assert len(candidates) == 24
    for row in candidates:
        assert row.before == text[: row.start][-CONTEXT_CHARS:]
        assert row.after == text[row.start + len(row.value) :][:CONTEXT_CHARS]


def test_redaction_preserves_separator_before_value(spark):
    prefixes = ["pwd:  ", "pwd =\t", "'pwd' => '"]
    docs_df = make_documents_with_source(
        spark, [prefix + generate_fake_key(5)[:9] for prefix in prefixes]
    )
    redacted_df = redact_secrets(docs_df, Forest(("1",), ("word",)))
    assert collect_by_id(redacted_df, "text") == {
        doc_id: f"{prefix}[SECRET]" for doc_id, prefix in enumerate(prefixes)
    }


def test_redaction_masks_only_secrets(spark, forest):
    key = generate_fake_key(900)
    digest = generate_fake_key(901, "0123456789abcdef")
    text = f'api_key = "{key}" {generate_text(1, 30)} commit: {digest} {generate_text(2, 30)}\x01 token: {digest} end'
    masked_text = text.replace(key, "[SECRET]").replace(
        f"token: {digest}", "token: [SECRET]"
    )
    redacted_df = redact_secrets(
        make_documents_with_source(spark, [text, *EDGE_CASE_TEXTS]), forest
    )
    assert collect_by_id(redacted_df, "text") == dict(
        enumerate([masked_text, *EDGE_CASE_TEXTS])
    )


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_tables(
    spark, forest
):
    docs_df = make_documents_with_source(
        spark, [f'api_key = "{generate_fake_key(902)}"'] * 2, [None, None]
    )
    docs_df = docs_df.withColumns(
        {name: lit(1) for name in (*CONFLICTING_COLUMNS, "value", "before", "finding")}
    )
    assert scan_secrets(docs_df, forest).select(
        "doc_id", "start", "is_secret"
    ).collect() == [(None, 11, True)]
    assert (
        redact_secrets(docs_df, forest).collect()
        == docs_df.withColumn("text", lit('api_key = "[SECRET]"')).collect()
    )
    assert scan_secrets(docs_df.limit(0), forest).collect() == []
    assert [
        row.score
        for row in scan_secrets(
            docs_df, train_forest(create_local_frame(spark, [], FINDINGS_SCHEMA))
        ).collect()
    ] == [1]
