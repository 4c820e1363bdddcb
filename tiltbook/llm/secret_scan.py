"""Finding credentials: by fixed rules, and by how random a token looks.

Two first-order Markov chains over characters are trained, one on random strings and one on ordinary identifiers. A
token is a secret if the first explains it far better. Once trained, a scan is one pass of built-in functions.
"""

import math
from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    explode,
    get,
    greatest,
    initcap,
    instr,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tiltbook.llm.columns import (
    array_literal,
    let,
    sanitize_text,
    with_struct_fields,
    with_text,
)
from tiltbook.llm.spans import Measure, kind_rank, find_matches, prefix_scan, sort_spans

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"

# The characters of the tokens that the chains judge, by class.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
# Java tests a class of single characters against a table, over twice as fast as one of ranges.
_TOKEN = f"[{_ALPHABET}]{{16,}}={{0,2}}"


class RandomnessModel(NamedTuple):
    """The log-likelihood ratio of each pair of characters, and the sum of them that makes a token a secret."""

    ratios: list[float]
    threshold: float = 10.0

    def score(self, token: Column) -> Column:
        """The logarithm of how much likelier ``token`` is as a random string than as an identifier."""

        def total(data: Column, ratios: Column) -> Column:
            def add(so_far: Column, place: Column) -> Column:
                return coalesce(so_far + ratios[_bigram_index_at(data, place)], so_far)

            return aggregate(sequence(lit(1), length(data)), lit(0.0), add)

        return let(
            token.cast("binary"),
            lambda data: let(
                array_literal(self.ratios, "double"), partial(total, data)
            ),
        )


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both chains to samples of a ``token`` with the label ``is_random``.

    Samples with a null are ignored. Without samples of both labels the model finds nothing.
    """
    data = col("token").cast("binary")
    places = samples.select(
        "is_random", "token", explode(sequence(lit(1), length(data))).alias("place")
    )
    pairs = places.select(
        "is_random", _bigram_index_at(data, col("place")).alias("pair")
    )
    counts = np.zeros((2, len(_ALPHABET) ** 2))
    for is_random, pair, count in (
        pairs.groupBy(*pairs.columns).count().dropna().collect()
    ):
        counts[int(is_random), pair] = count
    if not counts.any(axis=1).all():
        return RandomnessModel([0.0] * counts.shape[1])
    ordinary, random = (
        _estimate_transition_matrix(table.reshape(len(_ALPHABET), -1))
        for table in counts
    )
    return RandomnessModel(np.log(random / ordinary).round(2).ravel().tolist())


def generate_labelled_samples(docs: DataFrame, max_phrases: int = 5000) -> DataFrame:
    """Samples for ``train_model`` where none were labelled by hand.

    At most ``max_phrases`` phrases of the corpus, chosen by hash, are spelt in the usual styles of identifiers. As many
    digests are spelt in the usual alphabets of keys.
    """
    one_in = max(1, math.ceil(docs.count() / max_phrases))
    texts = docs.select(sanitize_text().alias("text")).filter(
        xxhash64("text") % one_in == 0
    )
    phrase = explode(
        regexp_extract_all(
            "text", lit(r"\b[A-Za-z]{2,20}+(?: [A-Za-z]{2,20}+){2}\b"), 0
        )
    )
    phrases = (
        texts.select(phrase.alias("phrase"))
        .distinct()
        .orderBy(xxhash64("phrase"))
        .limit(max_phrases)
    )
    words = lower("phrase")
    number = pmod(F.hash("phrase"), lit(3000))
    styles = [
        translate(initcap(words), " ", ""),
        concat(translate(initcap(words), " ", ""), number % 100),
        translate(upper(words), " ", "_"),
        translate(words, " ", "_"),
        concat_ws("-", translate(words, " ", "-"), number, number % 30),
        concat_ws("/", number, translate(words, " ", "/")),
    ]
    ordinary = phrases.select(
        explode(array(*styles)).alias("token"), lit(False).alias("is_random")
    )

    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base36 = concat(
        *[conv(substring(digest, start, 15), 16, 36) for start in (1, 16, 31)]
    )
    alphabets = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        base36,
        lower(base36),
    ]
    random = docs.sparkSession.range(max_phrases).select(
        explode(array(*alphabets)), lit(True)
    )
    return ordinary.union(random)


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """``docs`` with the ``spans`` of the secrets in their whole text.

    A span has one of the ``KINDS``, a ``start`` and an exclusive ``end`` in code points, and the ``value_start`` of
    the secret itself, which in an assignment follows its name. Spans are ordered by start and then kind. Those of the
    rules may overlap across kinds. The model adds each random token that no single one of them covers.

    A null or empty text has no spans. Every row is kept, repeated ones too, and a column ``spans`` is replaced.
    """
    return with_struct_fields(
        docs,
        struct(
            let(
                sanitize_text(), lambda text: _find_secret_spans(text, model, length)
            ).alias("spans")
        ),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """``docs`` with a ``placeholder`` for each secret value, or for several that overlap. A null text stays null."""

    def redact(text: Column) -> Column:
        spans = sort_spans(
            _find_secret_spans(text, model, octet_length),
            lambda span: span["value_start"],
        )
        return let(
            spans,
            lambda spans: array_join(
                _split_around_spans(text.cast("binary"), spans), placeholder
            ),
        )

    return with_text(docs, when(col("text").isNotNull(), let(sanitize_text(), redact)))


def _find_secret_spans(
    text: Column, model: RandomnessModel, measure: Measure
) -> Column:
    def as_spans(
        kind: str,
        found: Column,
        value: Callable[[Column], Column] = lambda match: match["value"],
    ) -> Column:
        return transform(
            found,
            lambda match: struct(
                lit(kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                (match["end"] - length(value(match))).alias("value_start"),
            ),
        )

    def assigned(match: Column) -> Column:
        return regexp_extract(match["value"], _ASSIGNMENT, 1)

    def searched_if(worthwhile: Column, pattern: str) -> Column:
        return find_matches(when(worthwhile, text).otherwise(""), pattern, measure)

    def with_rules(tokens: Column) -> Column:
        assignments = searched_if(text.contains("=") | text.contains(":"), _ASSIGNMENT)
        assignments = F.filter(
            assignments, lambda match: length(assigned(match)) >= _MIN_ASSIGNED_CHARS
        )
        return concat(
            as_spans("assign", assignments, assigned),
            as_spans("access", searched_if(size(tokens) > 0, _ACCESS_KEY)),
            as_spans(
                "hex",
                searched_if(
                    exists(tokens, lambda token: token["value"].rlike(_HEX)), _HEX
                ),
            ),
            as_spans(
                "random",
                F.filter(
                    tokens, lambda token: model.score(token["value"]) >= model.threshold
                ),
            ),
        )

    def without_covered(spans: Column, reach: Column) -> Column:
        def is_new(span: Column, i: Column) -> Column:
            return (span["kind"] != "random") | (
                span["end"] > zeroifnull(get(reach, i - 1))
            )

        return F.filter(spans, is_new)

    found = let(find_matches(text, _TOKEN, measure), with_rules)
    ordered = sort_spans(
        found, lambda span: struct(span["start"], kind_rank(span, KINDS))
    )
    return let(
        ordered,
        lambda spans: let(
            _running_max_end(spans), lambda reach: without_covered(spans, reach)
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """The furthest end of the spans so far."""
    return prefix_scan(spans["end"], greatest)


def _split_around_spans(data: Column, spans: Column) -> Column:
    """The texts before, between and after the values of ``spans``, which are ordered and count bytes of ``data``."""
    starts = array_prepend(_running_max_end(spans), 0)
    ends = array_append(spans["value_start"], length(data))

    def pieces(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: when(start <= end, substr(data, start + 1, end - start)),
        )

    return let(data, pieces).cast("array<string>")


def _bigram_index_at(data: Column, place: Column) -> Column:
    """The number of the pair of characters at a place in a token's bytes; null if one is not in the alphabet."""
    first, second = (
        instr(lit(_ALPHABET), substr(data, place + i, lit(1)).cast("string")) - 1
        for i in (0, 1)
    )
    return when(
        (place < length(data)) & (least(first, second) >= 0),
        first * len(_ALPHABET) + second,
    )


def _estimate_transition_matrix(counts: np.ndarray) -> np.ndarray:
    """The probability of each next character. Half of it follows the classes, which covers pairs never seen."""
    classes = np.array(
        [
            [character in members for members in _CHAR_CLASSES]
            for character in _ALPHABET
        ],
        float,
    )
    class_counts = classes.T @ counts @ classes + 1
    by_class = (
        classes
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / classes.sum(axis=0))
        @ classes.T
    )
    by_character = counts + len(_ALPHABET) * by_class
    return (by_character / by_character.sum(axis=1, keepdims=True) + by_class) / 2
