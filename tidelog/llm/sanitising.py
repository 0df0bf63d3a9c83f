"""Redact personal data and the terms that could disclose it. Runs entirely in the JVM.

Protected entities are the identifiers in the corpus plus any caller-supplied terms. Redacting an
entity c is ineffective if a remaining term t reveals it. The fraction of c's information that t
discloses is PMI(c; t) / IC(c), estimated from document co-occurrence. See Sánchez and Batet,
"C-sanitized" (2016).

Every entity is scored, even if it occurs in only one text. Every rare word in that text would look
revealing, so the estimate is damped: the PMI is smoothed, then weighted by the probability that the
co-occurrence is not due to chance. Proximity to an entity or frequent co-occurrence rules chance out.

A term above the disclosure threshold is generalised to its prefix class, e.g. `94107` to `941*`.
Prefix classes are scored like terms. If the class also exceeds the threshold, the term is redacted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.barriers import pushdown_barrier, chain_transforms
from tidelog.llm import identifiers
from tidelog.llm.arrays import cumulative_max
from tidelog.llm.lookups import DEMAND_COLUMN, LookupTable
from tidelog.storage.scratch import stage

TERM_KIND = "term"
REDACTION_LABEL = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_CLASS_PREFIX_CHARS = 3

# Marks the words that belong to identifiers during tokenization.
_ENTITY_MARKER = "\0"
_MARKED_TERM_PATTERN = r"[\p{L}\p{M}\p{N}\x00]+"

# Pseudocount added for texts that contain the term but not the entity.
_SMOOTHING_PSEUDOCOUNT = 0.5
# Probability that a term very far from an entity co-occurs with it in one text by chance.
_DISTANT_TERM_PROBABILITY = 1 / 3


@dataclass(frozen=True)
class DisclosureRule:
    """Criteria for deciding whether a term reveals an entity.

    A term is revealing if, after damping, it discloses more than `max_disclosure` of the entity's
    information. A text has full weight if the term is within `near_words` of an entity, and less as
    the distance grows. `protected_terms` are single words treated as additional entities.
    """

    max_disclosure: float = 0.9
    near_words: int = 8
    protected_terms: tuple[str, ...] = ()


def find_personal_data(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return each row's `doc_id`, sorted `spans` (see `identifiers`) and `sanitised` text.

    Each occurrence of a revealing term outside an identifier gets a span of kind `term`. Null and
    empty texts have no spans and are unchanged; long texts are searched in full. Duplicate rows are
    all counted and returned, but identical texts count only once as evidence for a term. Empty
    input returns no rows, and other columns are ignored.
    """
    annotated = _with_spans(docs, F.struct("doc_id"), rule)
    sanitised = identifiers.replace_spans(F.col("text"), F.col("spans"))
    return annotated.select("row.doc_id", "spans", sanitised.alias("sanitised"))


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Sanitise `text`, keeping all rows and columns. Recompute `n_chars` for changed texts."""
    annotated = _with_spans(docs, F.struct("*"), rule)
    annotated = annotated.withColumn(
        "text", identifiers.replace_spans(F.col("text"), F.col("spans"))
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.size("spans") > 0, updated_row).otherwise(F.col("row"))
    return annotated.select(pushdown_barrier(row).alias("row")).select("row.*")


def find_revealing_terms(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return each revealing `term` or class with `term_docs` and its max undamped `disclosure`."""
    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    n_docs = F.lit(docs.count())
    entity_texts = stage(_find_texts_with_entities(texts, rule))
    mentions = entity_texts.select(
        "text_key", "copies", F.explode("entities").alias("entity")
    )
    entities = LookupTable(_deduplicate_entities(mentions), "entity")

    # Above this document frequency, a term stays below the threshold even with full co-occurrence.
    entity_docs = F.col("entity_docs")
    max_term_docs = F.ceil(
        entity_docs * F.pow(n_docs / entity_docs, 1 - rule.max_disclosure)
    )
    global_max_term_docs = entities.table.agg(F.max(max_term_docs)).first()[0] or 0
    doc_frequencies = (
        texts.select(F.explode(_terms_and_classes(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
        .filter(F.col("term_docs") <= global_max_term_docs)
        .withColumn(DEMAND_COLUMN, F.col("term_docs"))
    )
    term_occurrences = entity_texts.select("text_key", F.inline("terms"))
    distance = F.col("distance")
    distance_factor = F.when(
        distance > rule.near_words, 1 - rule.near_words / distance
    ).otherwise(0)
    cooccurrences = (
        LookupTable(doc_frequencies, "term")
        .join(term_occurrences, "inner")
        .join(entities.join(mentions, "inner"), "text_key")
        .filter(F.col("term_docs") <= max_term_docs)
        .groupBy("entity", "entity_docs", "term", "term_docs")
        .agg(
            F.sum("copies").alias("shared_docs"),
            F.avg("copies").alias("docs_per_text"),
            F.product(_DISTANT_TERM_PROBABILITY * distance_factor).alias("chance"),
        )
    )
    information = F.log2(n_docs / entity_docs)

    def compute_disclosure(term_docs: Column) -> Column:
        return F.try_divide(
            F.log2(F.col("shared_docs") / term_docs) + information, information
        )

    smoothed = compute_disclosure(
        F.col("term_docs") + _SMOOTHING_PSEUDOCOUNT * F.col("docs_per_text")
    )
    return (
        cooccurrences.filter(smoothed * (1 - F.col("chance")) > rule.max_disclosure)
        .withColumn("disclosure", compute_disclosure(F.col("term_docs")))
        .groupBy("term", "term_docs")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _find_texts_with_entities(texts: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return `text_key`, `copies`, `entities` and `terms` for each distinct text with entities."""
    text, spans = F.col("text"), F.col("spans")
    entities = F.transform(spans, identifiers.entity_of)
    if rule.protected_terms:
        entities = F.concat(
            entities,
            F.filter(_distinct_terms(text), lambda term: _is_protected(term, rule)),
        )
    return (
        texts.withColumn("spans", pushdown_barrier(identifiers.identifier_spans(text)))
        .withColumn("entities", pushdown_barrier(F.array_distinct(entities)))
        .filter(F.size("entities") > 0)
        .groupBy("text", "spans", "entities")
        .agg(F.count("*").alias("copies"))
        .select(
            F.unhex(F.md5(text)).alias("text_key"),
            "copies",
            "entities",
            _terms_with_distances(text, spans, rule).alias("terms"),
        )
    )


def _terms_with_distances(text: Column, spans: Column, rule: DisclosureRule) -> Column:
    """Return each distinct `term` or class in a text and its min word `distance` to an entity."""

    def mark_span(span: Column) -> Column:
        return span.withField(
            "label",
            F.regexp_replace(span["value"], _TERM_PATTERN, f"$0{_ENTITY_MARKER}"),
        )

    def is_entity(word: Column) -> Column:
        return word.contains(_ENTITY_MARKER) | _is_protected(word, rule)

    def with_prefix_class(word: Column, distance: Column) -> Column:
        terms = (word, _prefix_class(word))
        return F.array(
            *(
                F.struct(term.alias("term"), distance.alias("distance"))
                for term in terms
            )
        )

    def keep_min_distance(sorted_terms: Column) -> Column:
        def is_first(entry: Column, i: Column) -> Column:
            return ~entry["term"].eqNullSafe(F.get(sorted_terms, i - 1)["term"])

        return F.filter(sorted_terms, is_first)

    unmarked = F.replace(text, F.lit(_ENTITY_MARKER), F.lit(" "))
    marked = identifiers.replace_spans(unmarked, F.transform(spans, mark_span))
    flags = F.transform(
        F.regexp_extract_all(F.lower(marked), F.lit(_MARKED_TERM_PATTERN), 0), is_entity
    )
    term_distances = F.zip_with(
        _words(text),
        chain_transforms(flags, _distances_to_nearest_flag),
        with_prefix_class,
    )
    return chain_transforms(F.sort_array(F.flatten(term_distances)), keep_min_distance)


def _distances_to_nearest_flag(flags: Column) -> Column:
    """Return the distance from each array element to the nearest true element."""

    def distances_to_previous(values: Column) -> Column:
        positions = F.transform(
            values, lambda value, i: F.when(value, i + 1).otherwise(0)
        )
        previous_positions = F.slice(cumulative_max(positions), 2, F.size(values))
        return F.transform(
            previous_positions, lambda pos, i: F.when(pos > 0, i + 1 - pos)
        )

    distances_to_next = F.reverse(distances_to_previous(F.reverse(flags)))
    return F.zip_with(
        distances_to_previous(flags), distances_to_next, lambda x, y: F.least(x, y)
    )


def _deduplicate_entities(mentions: DataFrame) -> DataFrame:
    """Keep one representative of each set of entities that occur in exactly the same texts.

    This avoids pairing every address with every term when a long address list has several versions.
    """
    return (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("entity_docs"),
            F.count("*").alias(DEMAND_COLUMN),
            F.bit_xor(F.xxhash64("text_key")).alias("texts"),
        )
        .groupBy("texts", "entity_docs", DEMAND_COLUMN)
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )


def _with_spans(docs: DataFrame, row: Column, rule: DisclosureRule) -> DataFrame:
    text = F.col("text")
    rows = docs.select(row.alias("row"), F.make_valid_utf8("text").alias("text"))
    # Hash collisions are harmless: colliding texts only share a list of terms to search for.
    rows = rows.withColumn("text_hash", F.xxhash64(text))
    rows = LookupTable(_build_replacement_labels(rows, rule), "text_hash").join(rows)

    def get_label(value: Column) -> Column:
        replacement = F.try_element_at("labels", F.lower(value))
        return F.when(_is_protected(F.lower(value), rule), REDACTION_LABEL).otherwise(
            replacement
        )

    def drop_covered_terms(spans: Column) -> Column:
        def null_if_covered(span: Column, previous_max_end: Column) -> Column:
            return F.when(
                (span["kind"] != TERM_KIND) | (span["end"] > previous_max_end), span
            )

        return F.array_compact(
            identifiers.zip_with_previous_max_end(spans, null_if_covered)
        )

    def add_term_spans(base_spans: Column) -> Column:
        term_spans = identifiers.find_pattern_spans(
            text, _TERM_PATTERN, TERM_KIND, len(identifiers.IDENTIFIER_KINDS), get_label
        )
        all_spans = chain_transforms(
            F.sort_array(F.concat(base_spans, term_spans)), drop_covered_terms
        )
        return F.when(
            F.isnotnull("labels") | bool(rule.protected_terms), all_spans
        ).otherwise(base_spans)

    spans = chain_transforms(identifiers.identifier_spans(text), add_term_spans)
    return rows.select("row", "text", pushdown_barrier(spans).alias("spans"))


def _build_replacement_labels(rows: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Build a term-to-replacement map, `labels`, for each `text_hash` with revealing terms."""
    revealing = stage(
        find_revealing_terms(rows, rule).select(
            "term", F.col("term_docs").alias(DEMAND_COLUMN)
        )
    )
    is_class = F.col("term").endswith("*")
    classes = revealing.filter(is_class).select(
        F.col("term").alias("class"),
        F.lit(REDACTION_LABEL).alias("label"),
        DEMAND_COLUMN,
    )
    terms = revealing.filter(~is_class).withColumn(
        "class", _prefix_class(F.col("term"))
    )
    labelled = LookupTable(classes, "class").join(terms)
    labelled = labelled.select(
        "term", F.coalesce("label", "class").alias("label"), DEMAND_COLUMN
    )

    term_occurrences = rows.select(
        "text_hash", F.explode(_distinct_terms(F.col("text"))).alias("term")
    )
    matches = LookupTable(labelled, "term").join(term_occurrences, "inner")
    matches = matches.groupBy("text_hash", "term", "label").count()
    labels = F.map_from_entries(F.collect_list(F.struct("term", "label")))
    return matches.groupBy("text_hash").agg(
        labels.alias("labels"), F.max("count").alias(DEMAND_COLUMN)
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(_words(text))


def _terms_and_classes(text: Column) -> Column:
    return chain_transforms(
        _distinct_terms(text),
        lambda terms: F.concat(
            terms, F.array_distinct(F.transform(terms, _prefix_class))
        ),
    )


def _prefix_class(term: Column) -> Column:
    return F.concat(F.substring(term, 1, _CLASS_PREFIX_CHARS), F.lit("*"))


def _is_protected(term: Column, rule: DisclosureRule) -> Column:
    return term.isin([protected.lower() for protected in rule.protected_terms])
