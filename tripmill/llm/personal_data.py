"""Finding and masking personal data by bootstrapping from contexts, with built-in functions only.

Mail addresses, IP addresses, card numbers and international phone numbers are known by their form.
They are the seeds. The words around them become lexical patterns, which form a graph with all the
identifiers that they surround anywhere in the corpus. Scores then pass back and forth (Agichtein
and Gravano, 2000): a pattern is trusted if its instances are, and an instance if trusted patterns
surround it. So "call me at _" finds a local number, which can in turn vouch for "fax _".

The graph counts distinct instances, so copies of a page add no weight.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.expressions import let, prefix_scan, text_digest
from tripmill.llm.mentions import (
    IDENTIFIER_RANK,
    SEED_ENTITY_TYPES,
    context_patterns,
    entity_type_name,
    extract_mentions,
)
from tripmill.llm.rows import join_findings
from tripmill.operators.joins import join_group_figures
from tripmill.sources.workspace import materialize_as_parquet

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, rank: int, end: int>>)"
# Texts are cut into chunks for masking, since finding a position takes time in proportion to it.
_CHUNK_CHARS = 512


@dataclass(frozen=True)
class BootstrapConfig:
    """How far trust spreads from the seeds.

    Attributes:
        rounds: How often scores pass to the patterns and back.
        min_confidence: A pattern is trusted from this mean score of its instances.
        doubt: Instances with a score of 0 that are added to each mean, so that a few prove nothing.
        decay: The highest score of a discovered instance, where a seed has 1.
    """

    rounds: int = 3
    min_confidence: float = 0.75
    doubt: float = 2.0
    decay: float = 0.95

    def discover(self, found: DataFrame) -> DataFrame:
        """The ``score`` of each ``instance`` among the mentions that trusted patterns surround."""
        links = found.select(
            "instance", "is_seed", F.explode("patterns").alias("pattern")
        )
        seed_score = F.max(F.col("is_seed").cast("double")).alias("seed_score")
        edges = materialize_as_parquet(
            links.groupBy("pattern", "instance").agg(
                seed_score, F.count("*").alias("uses")
            ),
            "pattern-graph",
        )

        discovered = self._score_instances(edges, edges.withColumn("score", F.lit(0.0)))
        for _ in range(self.rounds - 1):
            scored = join_group_figures(
                edges, discovered, ["instance"], size="n_patterns", how="left"
            )
            discovered = self._score_instances(edges, scored)
        return discovered

    def _score_instances(self, edges: DataFrame, scored_edges: DataFrame) -> DataFrame:
        confidence = F.sum(F.greatest("seed_score", "score")) / (
            F.count("*") + self.doubt
        )
        is_open = F.col("seed_score") == 0
        trusted = (
            scored_edges.groupBy("pattern")
            # Rounding keeps the order of additions from deciding a tie.
            .agg(
                F.round(confidence, 9).alias("confidence"),
                F.count_if(is_open).alias("n_open"),
            ).filter(
                (F.col("confidence") >= self.min_confidence) & (F.col("n_open") > 0)
            )
        )
        any_right = 1 - F.product(1 - F.col("confidence"))
        return (
            join_group_figures(
                edges.filter(is_open), trusted, ["pattern"], size="n_open"
            )
            .groupBy("instance")
            .agg(
                (self.decay * any_right).alias("score"),
                F.count("*").alias("n_patterns"),
                F.sum("uses").alias("n_mentions"),
            )
        )


def _spans_by_text(documents: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Per ``key`` of a text with personal data: its ``spans`` in order."""
    located = documents.select(
        text_digest("text").alias("key"),
        extract_mentions(F.col("text")).alias("mentions"),
    )
    found = materialize_as_parquet(
        located.select("key", F.inline_outer("mentions"))
        .filter(F.col("value").isNotNull())
        .select(
            "key",
            F.struct("start", "rank", "end").alias("span"),
            (F.col("rank") < IDENTIFIER_RANK).alias("is_seed"),
            text_digest(F.lower("value")).alias("instance"),
            context_patterns(F.col("before"), F.col("after")).alias("patterns"),
        ),
        "mentions",
    )
    confirmed = join_group_figures(
        found.filter(~F.col("is_seed")),
        bootstrap.discover(found),
        ["instance"],
        size="n_mentions",
        how="left_semi",
    )
    spans = F.sort_array(F.collect_set("span"))
    return (
        found.filter("is_seed")
        .unionByName(confirmed)
        .groupBy("key")
        .agg(spans.alias("spans"), F.ceil(F.count("*") / F.size(spans)).alias("copies"))
    )


def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Per document: ``doc_id``, and its ``spans`` of ``kind``, ``start`` and exclusive ``end``.

    Positions count code points. Spans are ordered by start, and then as email, ip, card, phone and
    identifier. Seeds of different kinds may overlap. A discovered identifier is reported wherever
    it occurs, also outside the patterns that found it.

    A null or empty text has no spans, and a long one is searched whole. Every row comes back, also
    a repeated one or one with a null id. No documents give no rows.
    """

    def named(span: Column) -> Column:
        return F.struct(
            entity_type_name(span["rank"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    findings = _spans_by_text(documents, bootstrap)
    joined = join_findings(
        documents.select("doc_id", "text"), text_digest("text"), findings, "left"
    )
    return joined.select(
        "row.doc_id",
        F.transform(F.coalesce("spans", F.expr(_EMPTY_SPANS_SQL)), named).alias(
            "spans"
        ),
    )


def summarise_spans(found: DataFrame) -> DataFrame:
    """A report on ``find_personal_data``: the seeds' counts and digest, and all spans as text."""

    def written(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, written), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(
            F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_ENTITY_TYPES
        ),
        F.sha2(listed(of_kinds(*SEED_ENTITY_TYPES)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def rebuilt(chunks: Column, reach: Column) -> Column:
        def up_to_mask(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(reach, i - 1), F.lit(0))
            length = span["start"] - start
            first, count = (
                F.floor(chars / _CHUNK_CHARS).cast("int") for chars in (start, length)
            )
            nearby = F.array_join(F.slice(chunks, first + 1, count + 2), "")
            mask = F.concat(
                F.lit("["), F.upper(entity_type_name(span["rank"])), F.lit("]")
            )
            between = nearby.substr(start % _CHUNK_CHARS + 1, length)
            return F.when(length >= 0, F.concat(between, mask))

        rest = F.substr(text, F.element_at(reach, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, up_to_mask), ""), rest)

    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    reached = prefix_scan(spans["end"], F.greatest)
    return let(cut, lambda chunks: let(reached, lambda reach: rebuilt(chunks, reach)))


def mask_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """All rows and columns, with each span of ``find_personal_data`` replaced as in ``[EMAIL]``.

    Overlapping spans become one mask, named after the first. A text without spans, a null one
    included, stays as it is. Where there is a column ``n_chars``, a masked text gets its new
    length.
    """
    findings = _spans_by_text(documents, bootstrap)
    joined = join_findings(documents, text_digest("text"), findings, "left")
    row = F.col("row")

    def with_text(text: Column) -> Column:
        changed = row.withField("text", text)
        if "n_chars" in documents.columns:
            length = F.length(text).cast(documents.schema["n_chars"].dataType)
            changed = changed.withField("n_chars", length)
        return changed

    masked = let(_mask_spans(row["text"], F.col("spans")), with_text)
    return joined.select(
        F.inline(F.array(F.when(F.isnull("spans"), row).otherwise(masked)))
    )
