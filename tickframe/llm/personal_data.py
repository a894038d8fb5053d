"""Information-theoretic PII sanitisation, based on Sánchez and Batet, "C-sanitized" (2016).

Masking an address is not enough if a nearby word identifies the same person. An entity e has information content
IC(e) = -log p(e), of which a term t discloses PMI(e; t) = log(p(e | t) / p(e)). Both are estimated from document
frequencies in the corpus itself, and terms that disclose too much are redacted wherever they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import bind
from tickframe.llm.corpus import row_key, text_or_empty
from tickframe.llm.detectors import Detector, detect
from tickframe.llm.expressions import find_spans, replace_spans
from tickframe.llm.joins import annotate, skew_aware_join, split_by_bloom_filter
from tickframe.session import materialize, get_target_parallelism

TERM = r"\p{L}{3,}"
REMOVED = "[REMOVED]"

# Approximate number of entities per block when joining a text's terms to its entities.
BLOCK_ENTITIES = 128

_STEM_LETTERS = 2
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(digits).between(14, 19) & (luhn_sum % 10 == 0)


# Lookbehinds and possessive quantifiers do not affect the matches. They prevent quadratic backtracking and stack
# overflows on long runs of characters.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lower(match),
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", accepts=lambda ip: ip.rlike(_OCTETS)
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _extract_digits, _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _extract_digits,
        lambda digits: F.length(digits).between(10, 15),
    ),
)


def sanitize(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_disclosure: float = 0.95,
    min_support: int = 2,
) -> DataFrame:
    """Redact PII, adding `spans` and `sanitized_text` to every row.

    Each entity found by `detectors` is replaced with a placeholder for its kind, such as `[EMAIL]`. A term is a
    case-insensitive run of three or more letters. It co-occurs with an entity in every document that contains both,
    at any distance. If they co-occur in at least `min_support` distinct texts and PMI exceeds `max_disclosure` times
    the entity's IC, the term becomes a span of kind `term`. It is then truncated to its first two letters, or
    removed if even that prefix is rare enough to disclose the entity.

    Spans are (start, rank, end, kind, replacement), sorted by start and then by detector, with terms last. A null
    text has no spans and stays null. Duplicate rows count as documents but add no support, and get the same spans.
    Texts are never truncated, empty input stays empty, and existing columns with the output names are overwritten.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    mentions = materialize(
        texts.select("key", F.inline(detect(F.col("text"), detectors)))
    )
    disclosing_terms = materialize(
        find_disclosing_terms(texts, mentions, max_disclosure, min_support)
    )

    # Character offsets are expensive, so compute them only for documents that contain a disclosing term.
    terms = texts.select(
        "key", F.posexplode(_extract_terms(F.col("text"))).alias("place", "term")
    )
    prefiltered_terms, _ = split_by_bloom_filter(
        terms, F.col("term"), disclosing_terms.select("term")
    )
    term_redactions = prefiltered_terms.join(disclosing_terms, "term").select(
        "key", "place", "replacement"
    )
    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    entity_redactions = mentions.select(
        "key", "start", "rank", "end", "kind", placeholder.alias("replacement")
    )
    redactions = entity_redactions.unionByName(
        term_redactions, allowMissingColumns=True
    )
    redactions_by_doc = redactions.groupBy("key").agg(
        F.collect_set(F.struct(*redactions.columns[1:]))
    )

    annotated = annotate(
        docs,
        row_key(),
        redactions_by_doc,
        lambda matches: {"spans": _resolve_term_spans(matches, len(detectors))},
    )
    sanitized_text = replace_spans(
        F.col("text"), F.col("spans"), lambda span: span["replacement"]
    )
    return annotated.withColumn("sanitized_text", sanitized_text)


def find_disclosing_terms(
    texts: DataFrame, mentions: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return (term, replacement) for terms that exceed the disclosure threshold for any entity."""
    n_docs = F.lit(texts.count())
    doc_frequencies = materialize(
        texts.select(
            F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")
        )
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )

    entity_ic = F.log(n_docs / F.col("with_entity"))

    def exceeds_threshold(pair_count: Column) -> Column:
        return (
            entity_ic + F.log(pair_count / F.col("with_term"))
            > max_disclosure * entity_ic
        )

    # A pair's co-occurrence count is bounded by the document frequency of both its term and its entity.
    # Prune pairs that cannot exceed the threshold even at that bound.
    entity_texts = materialize(_texts_by_entity(mentions, min_support))
    max_frequency = (
        entity_texts.agg(
            F.max(F.col("with_entity") * F.exp((1 - max_disclosure) * entity_ic))
        ).first()[0]
        or 0
    )
    candidates = doc_frequencies.filter(
        F.col("with_term").between(min_support, max_frequency + 1)
    )
    prefiltered_texts, _ = split_by_bloom_filter(
        texts, F.col("key.content"), entity_texts.select("content")
    )
    terms = prefiltered_texts.select(
        "key.content",
        F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term"),
    )
    prefiltered_terms, _ = split_by_bloom_filter(
        terms, F.col("term"), candidates.select("term")
    )
    disclosing_terms = (
        join_terms_to_entities(
            prefiltered_terms.distinct().join(candidates, "term"), entity_texts
        )
        .filter(exceeds_threshold(F.least("with_entity", "with_term")))
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("support"))
        .filter(
            (F.col("support") >= min_support) & exceeds_threshold(F.col("with_both"))
        )
        .groupBy("term")
        .agg((max_disclosure * F.min(entity_ic)).alias("allowed"))
    )

    # A stem occurs in at least as many documents as its most frequent term, and cannot disclose more than its own IC.
    stem = F.left("term", F.lit(_STEM_LETTERS)).alias("stem")
    stems = doc_frequencies.groupBy(stem).agg(
        F.log(n_docs / F.max("with_term")).alias("stem_information")
    )
    replacement = F.when(
        F.expr("stem_information <= allowed"), F.concat("stem", F.lit("…"))
    ).otherwise(REMOVED)
    return skew_aware_join(disclosing_terms.select("*", stem), stems, "stem").select(
        "term", replacement.alias("replacement")
    )


def join_terms_to_entities(terms: DataFrame, entity_texts: DataFrame) -> DataFrame:
    """Join terms to entities on `content`, salting the key to spread texts with many entities across tasks.

    Adaptive query execution would not split such a text (a contact directory, for example): both inputs are small,
    and only the join output is large.
    """
    block_counts = materialize(
        entity_texts.groupBy("content").agg(
            F.ceil(F.count("*") / BLOCK_ENTITIES).alias("blocks")
        )
    )
    join_keys = ["content", "block"]
    n_tasks = get_target_parallelism(terms.sparkSession)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(block_counts, "content")
            .withColumn("block", salt)
            .drop("blocks")
            .repartition(n_tasks, *join_keys)
        )

    entity_salt = F.pmod(F.xxhash64("entity"), "blocks")
    all_salts = F.explode(F.expr("sequence(0, blocks - 1)"))
    return salt_and_repartition(terms, all_salts).join(
        salt_and_repartition(entity_texts, entity_salt), join_keys
    )


def _extract_terms(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(TERM), 0), lambda term: F.lower(term)
    )


def _texts_by_entity(mentions: DataFrame, min_support: int) -> DataFrame:
    """Return (entity, content, copies, with_entity) per distinct text, for entities in at least `min_support` texts.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one representative is
    kept. Otherwise, a contact directory with several versions would pair every address with every word.
    """
    # Identical texts share a content hash, so the row count of a mention is the number of copies of its text.
    entity = F.struct("kind", "identity").alias("entity")
    mention_counts = mentions.groupBy("key.content", "start", "rank", entity).agg(
        F.count("*").alias("copies")
    )
    entity_texts = materialize(
        mention_counts.select("content", "entity", "copies").distinct()
    )
    representatives = (
        entity_texts.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("support"),
            F.bit_xor("content").alias("texts"),
        )
        .filter(F.col("support") >= min_support)
        .groupBy("texts", "support", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return skew_aware_join(
        entity_texts, representatives.select("entity", "with_entity"), "entity"
    )


def _resolve_term_spans(redactions: Column, rank: int) -> Column:
    """Convert a document's redactions to sorted spans, resolving each term index (`place`) to character offsets."""

    def to_span(redaction: Column, terms: Column) -> Column:
        term = F.get(terms, redaction["place"])
        defaults = {
            "start": term["start"],
            "rank": F.lit(rank),
            "end": term["end"],
            "kind": F.lit("term"),
        }
        fields = (
            F.coalesce(redaction[name], default).alias(name)
            for name, default in defaults.items()
        )
        return F.struct(*fields, redaction["replacement"].alias("replacement"))

    term_spans = F.when(
        F.exists(redactions, lambda redaction: redaction["place"].isNotNull()),
        find_spans(F.col("text"), TERM),
    )
    return F.sort_array(
        bind(
            term_spans,
            lambda terms: F.transform(
                redactions, lambda redaction: to_span(redaction, terms)
            ),
        )
    )
