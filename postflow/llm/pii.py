"""Redaction of personal data and of the terms that could disclose it.

Regular expressions detect identifiers: email addresses, IP addresses, card numbers and phone numbers.
Each distinct identifier is a protected entity ``e``. A term ``t`` that co-occurs with it discloses

    PMI(e; t) = log p(e, t) / (p(e) p(t))

of the entity's information content ``IC(e) = -log p(e)``, where probabilities are fractions of all
distinct texts. A term is unsafe when ``PMI(e; t) >= IC(e) / alpha`` ("C-sanitized", Sánchez and
Batet, 2016). Every occurrence is then generalised to a short prefix, or removed if the prefix is
also unsafe. All text processing uses built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.binding import let
from postflow.llm import spans
from postflow.llm.batches import text_or_empty
from postflow.llm.joins import (
    join_skewed_aggregate,
    prefilter_by_keys,
    transform_candidate_rows,
    row_key,
)
from postflow.plans.barrier import with_pushdown_barrier
from postflow.plans.materialize import materialize

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers don't affect what matches. They prevent quadratic
# run time and stack overflows on long runs of characters.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"

SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]"
GENERALISED_PREFIX_CHARS = 2
REMOVED = "[REMOVED]"

# A text's sample is a bottom-k sketch of its term trigram hashes. The text is a near duplicate if at least
# this fraction of its sample appears in the samples of earlier texts (in key order) with the same entity.
SAMPLED_RUNS = 16
COPIED_SHARE = 0.25

# Approximate number of a text's entities that a task pairs with its terms at a time.
ENTITY_BATCH_SIZE = 32


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card(value: Column) -> Column:
    def apply_luhn_weight(char: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(char, "0123456789", "0246813579"))
            .otherwise(char)
            .cast("int")
        )

    digits = _extract_digits(value)
    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight),
        F.lit(0),
        lambda total, digit: total + digit,
    )
    return F.when(F.length(digits).between(13, 19), luhn_sum % 10 == 0).otherwise(False)


def find_identifier_spans(text: Column) -> Column:
    """Return the identifier spans in ``IDENTIFIER_KINDS`` order, each with its matched ``value``."""
    numeric_spans = F.concat(
        spans.find(text, "ip", IP_PATTERN, _is_valid_ipv4),
        spans.find(text, "card", CARD_PATTERN, _is_valid_card),
        spans.find(
            text,
            "phone",
            PHONE_PATTERN,
            lambda value: F.length(_extract_digits(value)).between(9, 15),
            text.contains("+"),
        ),
    )
    email_spans = spans.find(text, "email", EMAIL_PATTERN, only_if=text.contains("@"))
    return F.concat(
        email_spans, F.when(text.rlike("[0-9]"), numeric_spans).otherwise(F.array())
    )


def _split_terms(text: Column) -> Column:
    """Lowercase the text and split on every separator character, keeping empty terms."""
    return F.split(F.lower(text), SEPARATOR_PATTERN, -1)


def _generalise_term(term: Column) -> Column:
    return F.concat(F.substring(term, 1, GENERALISED_PREFIX_CHARS), F.lit("*"))


def _expand_term_forms(terms: Column) -> Column:
    """Return the distinct non-empty terms and their generalised forms."""
    return let(
        F.array_remove(F.array_distinct(terms), ""),
        lambda distinct_terms: F.array_union(
            distinct_terms, F.transform(distinct_terms, _generalise_term)
        ),
    )


def _sample_term_runs(terms: Column) -> Column:
    def hash_trigrams(tokens: Column) -> Column:
        return F.transform(
            tokens,
            lambda term, i: F.xxhash64(
                term, F.get(tokens, i + 1), F.get(tokens, i + 2)
            ),
        )

    return F.slice(
        F.sort_array(F.array_distinct(let(F.array_remove(terms, ""), hash_trigrams))),
        1,
        SAMPLED_RUNS,
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate texts by ``key`` and count their ``copies``.

    ``entities``, the remaining ``terms`` and ``sample`` are null unless the text contains an identifier.
    """

    def hash_entity(span: Column) -> Column:
        is_number = span["kind"].isin("card", "phone")
        value = F.when(is_number, _extract_digits(span["value"])).otherwise(
            F.lower(span["value"])
        )
        return F.xxhash64(span["kind"], value)

    def extract_features(terms: Column) -> Column:
        entities = F.array_distinct(F.transform("found", hash_entity))
        return F.struct(
            entities.alias("entities"),
            _expand_term_forms(terms).alias("terms"),
            _sample_term_runs(terms).alias("sample"),
        )

    text = F.col("text")
    redacted_text = spans.redact(
        text, spans.with_replacement(F.col("found"), lambda span: F.lit(" "))
    )
    features = with_pushdown_barrier(
        texts, "found", find_identifier_spans(text)
    ).select(
        "key",
        F.when(
            F.size("found") > 0, let(_split_terms(redacted_text), extract_features)
        ).alias("content"),
    )
    distinct_texts = features.groupBy("key").agg(
        F.count("*").alias("copies"), F.first("content").alias("content")
    )
    return materialize(distinct_texts.select("key", "copies", "content.*"), "pii-texts")


def _compute_entity_support(
    pii_texts: DataFrame, n_texts: int, min_support: int
) -> DataFrame:
    """Return ``key``, ``entity``, its document frequency ``with_entity``, and ``is_independent``.

    Entities with fewer than ``min_support`` independent texts are dropped. Entities that occur in
    exactly the same texts are reduced to one representative.
    """
    mentions = pii_texts.select("key", "sample", F.explode("entities").alias("entity"))
    entities = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"), F.bit_xor("key").alias("texts")
    )
    entities = (
        entities.filter(F.col("with_entity").between(min_support, n_texts - 1))
        .groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    trigrams = join_skewed_aggregate(mentions, entities, "entity").withColumn(
        "run", F.explode("sample")
    )
    trigrams = trigrams.select(
        "key", "entity", "with_entity", F.xxhash64("entity", "run").alias("run")
    )
    first_occurrences = trigrams.groupBy("run").agg(F.min("key").alias("first"))
    overlap_ratio = F.avg((F.col("first") < F.col("key")).cast("int"))
    flagged_mentions = join_skewed_aggregate(
        trigrams, first_occurrences, "run"
    ).groupBy("key", "entity", "with_entity")
    flagged_mentions = materialize(
        flagged_mentions.agg((overlap_ratio < COPIED_SHARE).alias("is_independent")),
        "pii-judged",
    )
    supported_entities = (
        flagged_mentions.filter("is_independent")
        .groupBy("entity")
        .count()
        .filter(F.col("count") >= min_support)
    )
    return materialize(
        join_skewed_aggregate(
            flagged_mentions, supported_entities.select("entity"), "entity"
        ),
        "pii-evidence",
    )


def _count_document_frequencies(
    texts: DataFrame, distinct_texts: DataFrame
) -> DataFrame:
    """Count the distinct texts that contain each ``term`` in the corpus, as ``with_term``.

    Texts with an identifier reuse their materialized terms, so the identifier patterns are not run again.
    """
    pii_texts = distinct_texts.filter("entities IS NOT NULL")

    def drop_duplicate_and_pii_texts(candidates: DataFrame) -> DataFrame:
        return (
            candidates.distinct()
            .join(pii_texts, "key", "left_anti")
            .select(*texts.columns)
        )

    affected_keys = distinct_texts.filter("entities IS NOT NULL OR copies > 1").select(
        "key"
    )
    # Explode the expression directly. With a column, Spark adds a filter below the joins that recomputes the terms.
    non_pii_terms = transform_candidate_rows(
        texts, F.col("key"), affected_keys, drop_duplicate_and_pii_texts
    ).select(F.explode(_expand_term_forms(_split_terms(F.col("text")))))
    all_terms = pii_texts.select(F.explode("terms").alias("term")).union(non_pii_terms)
    return all_terms.groupBy("term").agg(F.count("*").alias("with_term"))


def _count_co_occurrences(
    texts: DataFrame,
    distinct_texts: DataFrame,
    n_texts: int,
    alpha: float,
    min_support: int,
) -> DataFrame:
    """Return each term-entity pair's co-occurrence count (``together``) and both document frequencies.

    Only pairs that cannot be unsafe are pruned. A text with many entities, such as a directory,
    is paired in batches that are distributed across tasks.
    """
    pii_texts = distinct_texts.filter("entities IS NOT NULL")
    entity_support = _compute_entity_support(pii_texts, n_texts, min_support)
    n_batches = F.ceil(F.count("*") / ENTITY_BATCH_SIZE).alias("portions")
    supporting_texts = pii_texts.join(
        entity_support.groupBy("key").agg(n_batches), "key"
    )
    supporting_texts = materialize(
        supporting_texts.select("key", "portions", "terms"), "pii-supported"
    )
    candidate_terms = supporting_texts.select("key", F.explode("terms").alias("term"))
    doc_frequencies = _count_document_frequencies(texts, distinct_texts).filter(
        F.col("with_term") >= min_support
    )

    terms_by_text = (
        join_skewed_aggregate(candidate_terms, doc_frequencies, "term")
        .groupBy("key")
        .agg(F.collect_list(F.struct("term", "with_term")).alias("terms"))
    )
    entity_batches = (
        entity_support.join(supporting_texts.select("key", "portions"), "key")
        .groupBy("key", F.pmod("entity", "portions").alias("portion"))
        .agg(
            F.collect_list(F.struct("entity", "with_entity", "is_independent")).alias(
                "entities"
            )
        )
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = entity_batches.join(terms_by_text, "key").repartition(
        n_partitions, "key", "portion"
    )
    pairs = repartitioned.select("entities", F.inline("terms")).select(
        "term", "with_term", F.inline("entities")
    )
    # A more frequent term would be safe even if it appeared in every text that contains the entity.
    max_doc_frequency = F.ceil(
        F.col("with_entity") * F.pow(n_texts / F.col("with_entity"), 1 - 1 / alpha)
    )
    return (
        pairs.filter(F.col("with_term") <= max_doc_frequency)
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(
            F.count("*").alias("together"),
            F.count_if("is_independent").alias("support"),
        )
        .filter(F.col("support") >= min_support)
    )


def find_disclosing_terms(
    docs: DataFrame, alpha: float = 1.05, min_support: int = 2
) -> DataFrame:
    """Find the unsafe terms in a corpus, returning ``term``, ``disclosure``, ``kind`` and ``replacement``.

    ``disclosure`` is the largest fraction of any entity's information content that the term reveals.
    A term and an entity co-occur if they appear anywhere in the same text. They must co-occur in at
    least ``min_support`` independent texts, since any word unique to one text reveals the rest of it.
    Exact duplicates therefore count once throughout, and near duplicates add no support. Tokens inside
    an identifier don't count as term occurrences. An entity that appears in every text carries no
    information and makes no term unsafe.
    """
    texts = docs.select(
        F.xxhash64(text_or_empty()).alias("key"), text_or_empty().alias("text")
    )
    distinct_texts = _deduplicate_texts(texts)
    n_texts = distinct_texts.count()

    information_content = -F.log(F.col("with_entity") / n_texts)
    pmi = F.log(F.col("together") / F.col("with_term")) + information_content
    scored_terms = _count_co_occurrences(
        texts, distinct_texts, n_texts, alpha, min_support
    ).select("term", F.try_divide(pmi, information_content).alias("share"))
    unsafe_terms = materialize(
        scored_terms.filter(F.col("share") >= 1 / alpha)
        .groupBy("term")
        .agg(F.max("share").alias("disclosure")),
        "pii-unsafe",
    )

    unsafe_prefixes = unsafe_terms.filter(F.col("term").endswith("*")).select(
        F.col("term").alias("general")
    )
    exact_terms = unsafe_terms.filter(~F.col("term").endswith("*")).join(
        unsafe_prefixes, _generalise_term(F.col("term")) == F.col("general"), "left"
    )
    can_generalise = F.col("general").isNull() & (
        F.length("term") > GENERALISED_PREFIX_CHARS
    )
    return materialize(
        exact_terms.select(
            "term",
            "disclosure",
            F.when(can_generalise, "generalised").otherwise("removed").alias("kind"),
            F.when(can_generalise, _generalise_term(F.col("term")))
            .otherwise(REMOVED)
            .alias("replacement"),
        ),
        "pii-terms",
    )


def _find_term_spans(text: Column, matches: Column) -> Column:
    """Convert ``matches`` to character spans. Each match's ``place`` is its index among the text's terms."""

    def build_spans(strides: Column, offsets: Column) -> Column:
        return F.transform(
            F.sort_array(matches),
            lambda match: F.struct(
                offsets[match["place"]].alias("start"),
                (offsets[match["place"]] + strides[match["place"]] - 1).alias("end"),
                match["kind"].alias("kind"),
                match["replacement"].alias("replacement"),
            ),
        )

    lengths = F.transform(
        F.split(text, SEPARATOR_PATTERN, -1), lambda term: F.length(term) + 1
    )
    term_spans = let(
        lengths,
        lambda strides: let(
            spans.exclusive_scan(strides), lambda offsets: build_spans(strides, offsets)
        ),
    )
    return F.when(F.size(matches) > 0, term_spans).otherwise(F.array())


def sanitise(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Redact identifiers and unsafe terms, returning ``doc_id``, ``spans`` and the ``sanitised`` text.

    ``terms`` is the output of ``find_disclosing_terms``. ``spans`` lists the identifiers ordered by kind
    and position, then the unsafe terms outside them ordered by position. A null text has no spans and
    becomes an empty string. Texts are never truncated, duplicate rows are preserved, and empty input
    gives empty output.
    """
    keyed_docs = docs.select(
        "doc_id", text_or_empty().alias("text"), row_key().alias("key")
    )
    doc_terms = keyed_docs.select(
        "key", F.posexplode(_split_terms(F.col("text"))).alias("place", "term")
    )
    matches = prefilter_by_keys(doc_terms, F.col("term"), terms.select("term")).join(
        terms, "term"
    )
    matches = materialize(
        matches.groupBy("key").agg(
            F.collect_set(F.struct("place", "kind", "replacement")).alias("hits")
        ),
        "pii-hits",
    )

    unannotated = keyed_docs.withColumn(
        "hits", F.lit(None).cast(matches.schema["hits"].dataType)
    )
    annotated = transform_candidate_rows(
        unannotated,
        F.col("key"),
        matches.select("key"),
        lambda candidates: candidates.drop("hits")
        .join(matches, "key", "left")
        .select(*unannotated.columns),
    )
    text = F.col("text")
    identifier_spans = spans.with_replacement(
        find_identifier_spans(text),
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )
    docs_with_spans = with_pushdown_barrier(
        annotated,
        "spans",
        spans.append_uncovered_spans(
            identifier_spans, _find_term_spans(text, F.col("hits"))
        ),
    )
    return docs_with_spans.select(
        "doc_id", "spans", spans.redact(text, F.col("spans")).alias("sanitised")
    )
