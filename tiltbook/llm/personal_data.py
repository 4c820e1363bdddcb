"""Detect personal data (PII) by bootstrapping context patterns (Agichtein and Gravano, "Snowball", DL 2000).

Fixed rules find the seed identifiers. Context words become patterns, which form a bipartite graph with the identifiers
they surround. A pattern is accepted once most of its distinct identifiers are labelled with one kind. That label then
propagates to its unlabelled identifiers, which support further patterns. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    rtrim,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tiltbook.execution import checkpoint_df
from tiltbook.llm.columns import let, sanitize_text
from tiltbook.llm.spans import find_matches, sort_spans
from tiltbook.operators.joins import skew_safe_join


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    terms = transform(
        split(reverse(_extract_digits(value)), "").cast("array<int>"), luhn_term
    )
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# Regex and validator for each kind. The lookbehinds and possessive quantifiers do not change the matches, but they
# keep matching time linear and avoid stack overflows on long runs.
_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
KINDS = tuple(_RULES)

# A mention is a maximal run of the characters used by the rules that contains a digit or an @. Every rule match falls
# within a single mention, so each text is scanned only once.
_MENTION = (
    r"(?<![A-Za-z0-9._%+@-])(?:\((?=[0-9]++\)[ .-]?[0-9]))?(?=[A-Za-z._%+-]*+[0-9@])"
    r"(?:[0-9][ ().-]++(?=[0-9])|[A-Za-z0-9._%+@-])++"
)
# A mention is a candidate identifier if it fits the email address length limit and has 6+ digits or an inner @.
_MAX_IDENTIFIER_CHARS = 254
_IDENTIFIER = r"^(?:[^0-9]*+[0-9]){6}|\w@\w"
_CONTEXT_CHARS = 48
# Pseudocount of unlabelled identifiers added to every pattern, so a few chance seed matches cannot get it accepted.
_CONFIDENCE_SMOOTHING = 2


class PersonalDataResult(NamedTuple):
    """The per-document spans and learned context patterns returned by ``find_personal_data``."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, seeds: DataFrame | None = None, min_confidence: float = 0.7
) -> PersonalDataResult:
    """Return each document's ``doc_id`` and personal data ``spans``, along with the accepted patterns.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``confidence``, and a
    ``by_rule`` flag for fixed-rule matches. Spans are sorted by start. Rule matches are always kept and may overlap
    across kinds; a discovered identifier is tagged wherever it occurs. ``seeds`` optionally supplies more known
    identifiers, each a ``value`` with any ``kind``. Confidence ties resolve to the alphabetically last kind.

    Each row of ``docs`` produces one output row, even with a null or duplicate id. Null or empty texts have no spans.
    Duplicate texts add no evidence, and other columns are ignored.
    """
    text = col("text")
    mentions = find_matches(when(text.rlike("[0-9@]"), text).otherwise(""), _MENTION)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    parsed_docs = texts.select(
        "doc_id", transform(mentions, _classify_mention).alias("mentions")
    ).select(
        "doc_id",
        flatten("mentions.spans").alias("spans"),
        F.filter(
            "mentions.identifier", lambda identifier: identifier.isNotNull()
        ).alias("identifiers"),
    )
    parsed_docs = checkpoint_df(
        parsed_docs.withColumn("row", monotonically_increasing_id())
    )
    identifiers = parsed_docs.select("row", inline("identifiers"))

    labels = identifiers.select("value", "kind")
    labels = (
        labels.union(seeds.select("value", "kind")) if seeds is not None else labels
    )
    labels = (
        labels.dropna()
        .groupBy("value")
        .agg(F.max("kind").alias("kind"), lit(1.0).alias("confidence"))
    )
    edges = identifiers.select(explode("patterns").alias("pattern"), "value").distinct()
    labels, patterns = bootstrap(
        checkpoint_df(edges), checkpoint_df(labels), min_confidence
    )

    unlabelled = identifiers.filter(col("kind").isNull()).select(
        "row", "value", "start", "end"
    )
    span = _make_span(
        col("kind"), col("start"), col("end"), col("confidence"), by_rule=False
    )
    inferred = (
        skew_safe_join(unlabelled, labels, ["value"], "row")
        .groupBy("row")
        .agg(collect_list(span).alias("more"))
    )
    spans = sort_spans(
        coalesce(concat("spans", "more"), col("spans")), lambda span: span["start"]
    )
    return PersonalDataResult(
        parsed_docs.join(inferred, "row", "left").select(
            "doc_id", spans.alias("spans")
        ),
        patterns,
    )


def bootstrap(
    edges: DataFrame, labels: DataFrame, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Propagate labels over distinct (``pattern``, ``value``) edges until no new value is labelled.

    Returns the labelled values and the accepted patterns, each with a ``kind`` and a ``confidence``. A pattern's
    confidence is the total confidence of its values of one kind, divided by its smoothed value count. A new value
    inherits the confidence of its best pattern. Confidence therefore decays with each hop from the seeds, which stops
    propagation before semantic drift sets in.
    """
    while True:
        joined_edges = skew_safe_join(edges, labels, ["value"], "pattern", "left")
        votes = joined_edges.groupBy("pattern", "kind").agg(
            F.sum(col("confidence").cast("decimal(7, 6)"))
            .cast("double")
            .alias("weight"),
            count("*").alias("size"),
        )
        scored = votes.groupBy("pattern").agg(
            max_by("kind", struct("weight", "kind")).alias("kind"),
            (F.max("weight") / (F.sum("size") + _CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )
        patterns = checkpoint_df(scored.filter(col("confidence") >= min_confidence))

        unlabelled = joined_edges.filter(col("kind").isNull()).select(
            "pattern", "value"
        )
        candidates = skew_safe_join(unlabelled, patterns, ["pattern"], "value").groupBy(
            "value"
        )
        kind = max_by("kind", struct("confidence", "kind"))
        new_labels = checkpoint_df(
            candidates.agg(kind.alias("kind"), F.max("confidence").alias("confidence"))
        )
        if new_labels.isEmpty():
            return labels, patterns
        labels = labels.unionByName(new_labels)


def _make_span(
    kind: Column, start: Column, end: Column, confidence: Column, by_rule: bool
) -> Column:
    fields = {
        "kind": kind,
        "start": start,
        "end": end,
        "confidence": confidence,
        "by_rule": lit(by_rule),
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _classify_mention(mention: Column) -> Column:
    """Return a mention's rule-matched ``spans`` and its candidate ``identifier``, or null for the latter if none."""

    def find_rule_spans(kind: str) -> Column:
        pattern, is_valid = _RULES[kind]
        matches = F.filter(
            find_matches(mention["value"], pattern),
            lambda match: is_valid(match["value"]),
        )
        offset = mention["start"]
        return transform(
            matches,
            lambda match: _make_span(
                lit(kind),
                offset + match["start"],
                offset + match["end"],
                lit(1.0),
                True,
            ),
        )

    def with_identifier(spans: Column, value: Column) -> Column:
        identifier = struct(
            value.alias("value"),
            mention["start"].alias("start"),
            (mention["start"] + length(value)).alias("end"),
            get(spans, 0)["kind"].alias("kind"),
            _extract_context_patterns(mention, value).alias("patterns"),
        )
        is_candidate = (length(value) <= _MAX_IDENTIFIER_CHARS) & value.rlike(
            _IDENTIFIER
        )
        return struct(
            spans.alias("spans"), when(is_candidate, identifier).alias("identifier")
        )

    trimmed = rtrim(mention["value"], lit("._%+@-"))
    return let(
        concat(*map(find_rule_spans, KINDS)),
        lambda spans: let(trimmed, lambda value: with_identifier(spans, value)),
    )


def _extract_context_patterns(mention: Column, value: Column) -> Column:
    """Build patterns from the unigram and bigram before a mention and the bigram after it, on the same line.

    Each pattern replaces the mention with an ``<address>`` or ``<number>`` placeholder.
    """

    def extract_ngram(context: Column, pattern: str) -> Column:
        return get(
            regexp_extract_all(
                regexp_replace(lower(context), r"\s+", " "), lit(pattern), 0
            ),
            0,
        )

    left_context = substring_index(
        right(mention["before"], lit(_CONTEXT_CHARS)), "\n", -1
    )
    right_context = substring_index(
        left(mention["after"], lit(_CONTEXT_CHARS)), "\n", 1
    )
    placeholder = when(value.contains("@"), "<address>").otherwise("<number>")
    return array_compact(
        array(
            concat(extract_ngram(left_context, r"\p{L}++\P{L}*+$"), placeholder),
            concat(
                extract_ngram(left_context, r"\p{L}++\P{L}++\p{L}++\P{L}*+$"),
                placeholder,
            ),
            concat(
                placeholder,
                extract_ngram(right_context, r"^\P{L}*+\p{L}++\P{L}++\p{L}++"),
            ),
        )
    )
