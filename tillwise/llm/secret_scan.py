"""Secret scanning: a broad regex extracts candidates, and a random forest filters out the false positives.

The forest is trained on labelled findings (following Saha et al., 2020) and compiled to one SQL expression, so a scan
uses only built-in functions and runs no Python on the executors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    greatest,
    inline,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    right,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.documents import KEY_COLUMNS, select_keyed_texts, lower_ascii
from tillwise.operators.joins import skew_safe_join
from tillwise.sources.scratch import materialise_with_count

CONTEXT_CHARS = 48

# Words common in identifiers and placeholders, and rare in generated keys.
DICTIONARY = (
    "abstract access account admin api application auth base builder cache change class client config connection "
    "context controller create data database default demo dummy env error example factory fake file get handler here "
    "host http index insert key list load local manager message model name none null object pass password path "
    "placeholder private provider public redacted replace request response sample secret server service session set "
    "string test todo token type update user value version word your"
).split()
# Context keywords that indicate a credential, a non-sensitive identifier or an example value.
_CREDENTIAL_WORDS = "auth bearer credential key pass pwd secret token".split()
_IDENTIFIER_WORDS = "build checksum commit digest etag hash id integrity md5 order revision sha uuid version".split()
_EXAMPLE_WORDS = "dummy example fake placeholder replace sample".split()
# Path keywords that indicate example files, config files or files with generated hashes.
_PATH_WORDS = {
    "example_path": "doc example fixture mock readme sample spec test".split(),
    "settings_path": "conf credential deploy env properties secret settings".split(),
    "generated_path": "changelog lock manifest vendor".split(),
}
# Key prefixes of well-known issuers.
_ISSUER_PREFIX = r"\A(?:A[KS]IA[A-Z\d]{16}\z|AIza|gh[oprsu]_|sk_live_|xox[abp]-)"

_KEY_BLOCK = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
# The gap between "=", ":" or "=>" and the assigned value: any horizontal whitespace and an optional quote.
_ASSIGNMENT_GAP = r"""(?<=[=:])(?:(?<==)>)?\h*+["']?+"""
_ASSIGNED_VALUE = r"""(?<=["'])[^\s"']{6,}+|(?!//)[^\s"'=:,;@&]{6,}+={0,2}"""
# At least 16 key characters containing a digit, a lower-to-upper case change or 16 consecutive uppercase letters,
# followed by optional dot-separated segments (as in signed tokens) and padding.
_LONG_TOKEN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|[A-Z]{16}))"
    r"[\w+/-]++(?:\.[\w-]{8,}+){0,2}(?:={1,2}(?!\S))?"
)
# Group 2 captures the assignment gap, and group 1, 3 or 4 the candidate. No gap or token starts inside a word, so
# checking that first skips most positions in a text.
_CANDIDATE = rf"({_KEY_BLOCK})|(?<!\w)(?:({_ASSIGNMENT_GAP})({_KEY_BLOCK}|{_ASSIGNED_VALUE})|({_LONG_TOKEN}))"
# Every second part of a split text is a candidate of at least six characters, so this many parts cover CONTEXT_CHARS.
_CONTEXT_PARTS = 2 * math.ceil(CONTEXT_CHARS / 6)


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL expressions over the columns of :func:`candidate_features`, each voting 0 or 1."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees that classify a finding as a secret."""
        features_df = findings.drop("score").select(
            struct("*").alias("finding"), *candidate_features(self.dictionary)
        )
        return features_df.select(
            "finding.*",
            expr(f"({' + '.join(self.trees)}) / {len(self.trees)}").alias("score"),
        )


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return each candidate's ``doc_id``, ``path``, ``start``, ``value`` and ``before``/``after`` context.

    ``start`` is a zero-based character offset.
    """
    return _extract_candidates(docs, path_column).drop("text_hash", "part")


def train_forest(
    findings: DataFrame,
    trees: int = 31,
    depth: int = 10,
    max_findings: int = 20_000,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 42,
) -> Forest:
    """Train on at most ``max_findings`` distinct rows of ``value``, ``before``, ``after``, ``path``, ``is_secret``.

    Rows with a null value or label are dropped. If none remain, the forest classifies every candidate as a secret.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled = (
        findings.select(*columns).dropna(subset=["value", "is_secret"]).distinct()
    )
    sample = labelled.orderBy(xxhash64(*columns)).limit(max_findings)
    label = col("is_secret").cast("double").alias("label")
    train_df, row_count = materialise_with_count(
        sample.select(label, *candidate_features(dictionary))
    )
    if not row_count:
        return Forest(("1",), tuple(dictionary))
    feature_names = train_df.columns[1:]
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        train_df
    )
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        vectors
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return Forest(
        tuple(_tree_to_sql(debug_lines, feature_names) for debug_lines in tree_dumps),
        tuple(dictionary),
    )


def scan_secrets(
    docs: DataFrame, forest: Forest, min_score: float = 0.5, path_column: str = "source"
) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``path``, ``start``, ``length``, ``score`` and ``is_secret``.

    Candidate values are omitted, so the report is safe to share. Null and empty texts have no candidates, a null
    path is treated as empty, a null id is treated like any other id, and duplicate rows are reported once.
    """
    return forest.score(find_candidates(docs, path_column)).select(
        "doc_id",
        "path",
        "start",
        F.length("value").cast("long").alias("length"),
        "score",
        (col("score") >= min_score).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    min_score: float = 0.5,
    path_column: str = "source",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` reports with ``mask``, keeping all rows and columns of ``docs``."""
    secrets = forest.score(_extract_candidates(docs, path_column)).filter(
        col("score") >= min_score
    )
    secrets_by_doc = secrets.groupBy(*KEY_COLUMNS, "path").agg(
        collect_list("part").alias("secret_parts")
    )
    joined = skew_safe_join(
        _with_path(docs, path_column), secrets_by_doc, [*KEY_COLUMNS, "path"], "left"
    )
    masked_parts = transform(
        _split_on_candidates(),
        lambda part, index: when(array_contains("secret_parts", index), mask).otherwise(
            part
        ),
    )
    redacted_text = when(col("secret_parts").isNull(), col("text")).otherwise(
        array_join(masked_parts, "")
    )
    return joined.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def candidate_features(dictionary: Sequence[str] = DICTIONARY) -> list[Column]:
    """Build numeric features from a finding's length, prefix, character mix, dictionary coverage, path and context."""
    value = col("value")
    before, after, path = (
        lower_ascii(coalesce(name, lit(""))) for name in ("before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))
    preceding_name = regexp_extract(before, r"([\w-]+)\W*\z", 1)

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "value_length": length,
        "digits": match_ratio(r"\d"),
        "capitals": match_ratio("[A-Z]"),
        "vowels": match_ratio("[aeiouAEIOU]"),
        "issuer_prefix": value.rlike(_ISSUER_PREFIX),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "hex_digits": match_ratio("[0-9a-fA-F]"),
        "class_changes": match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        "case_changes": match_ratio("[a-z](?=[A-Z])"),
        "letter_digit_changes": match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(
            regexp_replace(lower_ascii(value), _regex_alternation(dictionary), "")
        )
        / length,
        "assigned": before.rlike(rf"{_ASSIGNMENT_GAP}\z"),
        "in_address": before.rlike(r"://[^\s/:]*:\z") & after.startswith("@"),
        "credential_name": preceding_name.rlike(_regex_alternation(_CREDENTIAL_WORDS)),
        "identifier_name": preceding_name.rlike(
            rf"(?<![a-z])(?:{_regex_alternation(_IDENTIFIER_WORDS)})(?![a-z])"
        ),
        "credential_nearby": concat_ws(" ", before, after).rlike(
            _regex_alternation(_CREDENTIAL_WORDS)
        ),
        "example_nearby": concat_ws(" ", before, after).rlike(
            _regex_alternation(_EXAMPLE_WORDS)
        ),
        **{
            name: path.rlike(rf"(?<![a-z])(?:{_regex_alternation(words)})")
            for name, words in _PATH_WORDS.items()
        },
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]


def _with_path(docs: DataFrame, path_column: str) -> DataFrame:
    return select_keyed_texts(docs, whole_row=True).withColumn(
        "path", col("row")[path_column].cast("string")
    )


def _split_on_candidates() -> Column:
    """Split the text at both ends of every candidate, so that candidates are at the odd indices.

    The delimiter is built from the text's own hash, so it does not occur in the text.
    """
    delimiter = concat(lit("<"), F.hex("text_hash"), lit(">"))
    return F.split(
        regexp_replace(
            "text", _CANDIDATE, concat(lit("$2"), delimiter, lit("$1$3$4"), delimiter)
        ),
        delimiter,
    )


def _extract_candidates(docs: DataFrame, path_column: str) -> DataFrame:
    parts = col("parts")

    def build_candidate(index: Column) -> Column:
        # The context includes neighbouring candidates, since the name a value is assigned to may itself be one.
        lookback = least(index, lit(_CONTEXT_PARTS))
        preceding = F.slice(parts, index - lookback + 1, lookback)
        following = F.slice(parts, index + 2, _CONTEXT_PARTS)
        return struct(
            index.alias("part"),
            F.length(parts[index - 1]).alias("gap"),
            parts[index].alias("value"),
            right(array_join(preceding, ""), lit(CONTEXT_CHARS)).alias("before"),
            left(array_join(following, ""), lit(CONTEXT_CHARS)).alias("after"),
        )

    candidate_indices = F.filter(
        sequence(lit(0), size(parts) - 1), lambda index: index % 2 == 1
    )
    split_docs = _with_path(docs, path_column).select(
        *KEY_COLUMNS, "path", _split_on_candidates().alias("parts")
    )
    candidates = split_docs.select(
        *KEY_COLUMNS, "path", inline(transform(candidate_indices, build_candidate))
    ).distinct()
    end = F.sum(col("gap") + F.length("value")).over(
        Window.partitionBy(*KEY_COLUMNS, "path").orderBy("part")
    )
    return candidates.select(
        *KEY_COLUMNS,
        "path",
        "part",
        (end - F.length("value")).alias("start"),
        "value",
        "before",
        "after",
    )


def _tree_to_sql(debug_lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree in the If, Else and Predict lines of MLlib's ``toDebugString`` to a SQL expression."""
    line = next(debug_lines)
    split = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split:
        return str(round(float(line.split()[-1])))
    left_sql = _tree_to_sql(debug_lines, feature_names)
    next(debug_lines)
    return f"IF({feature_names[int(split[1])]} <= {split[2]}D, {left_sql}, {_tree_to_sql(debug_lines, feature_names)})"


def _regex_alternation(words: Sequence[str]) -> str:
    return "|".join(map(re.escape, sorted(words, key=len, reverse=True)))
