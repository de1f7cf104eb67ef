"""Sparse TF-IDF index of licence templates, built once and queried with built-in Spark functions.

A term's weight is (1 + ln count) * (1 + ln((1 + templates) / (1 + templates with the term))). Out-of-vocabulary terms
get the highest IDF, so unrelated words lower a text's similarity. Each template has an anchor term, its *cue*: its long
word with the highest document frequency across templates. A *window* is the template-length slice of a text's terms
obtained by aligning the template's cue with an occurrence of that word in the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    trim,
    xxhash64,
)

from setsearch.runtime import BROADCAST_ROWS, join_summary, materialize

_TERM_PATTERN = r"[0-9]++(?:\.[0-9]++)?+|\p{L}[\p{L}0-9]*+"
_LONG_WORD_LENGTH = 7


@dataclass(frozen=True)
class TemplateIndex:
    """Inverted index of licence templates.

    ``postings`` has one row per template and term. ``cues`` serves as a substring prefilter: a text that contains none
    of them cannot contain any template's cue.
    """

    postings: DataFrame
    cues: list[str]
    template_count: int
    term_count: int
    longest: int

    @classmethod
    def of(cls, templates: DataFrame) -> TemplateIndex:
        """Build an index from templates with ``license``, ``text`` and optional ``names`` columns.

        Rows with a null ``license`` or ``text`` are dropped. ``names`` defaults to the terms of the licence id that
        also appear in the text.
        """
        id_terms = array_intersect(_terms("license"), _terms("text"))
        names = (
            coalesce("names", id_terms) if "names" in templates.columns else id_terms
        )
        names = transform(names, lambda name: _join_terms(_terms(name))).alias("names")
        templates = materialize(
            templates.select("license", lower("text").alias("text"), names)
            .dropna()
            .distinct()
        )
        template_count = templates.count()

        by_template = Window.partitionBy("template")
        by_term = Window.partitionBy("term")
        weight = _tf_idf(size("offsets"), col("spread"), template_count)
        cue_rank = struct(
            least(length("term"), lit(_LONG_WORD_LENGTH)), "spread", "term"
        )
        postings = materialize(
            templates.withColumn("template", xxhash64(*templates.columns))
            .select(
                "template",
                "license",
                "names",
                posexplode(_terms("text")).alias("offset", "term"),
            )
            .repartition("term")
            .groupBy("template", "license", "names", "term")
            .agg(collect_list("offset").alias("offsets"))
            .withColumns(
                {
                    "spread": count("*").over(by_term),
                    "first_template": F.min("template").over(by_term),
                }
            )
            .withColumns(
                {
                    "length": F.sum(size("offsets")).over(by_template).cast("int"),
                    "unit_weight": weight
                    / sqrt(F.sum(weight * weight).over(by_template)),
                    "cue": F.max(cue_rank).over(by_template)["term"],
                }
            )
        )
        size_exprs = ["coalesce(sum(size(offsets)), 0)", "coalesce(max(length), 1)"]
        cues, term_count, max_length = postings.selectExpr(
            "sort_array(collect_set(cue))", *size_exprs
        ).first()
        cues = [
            cue
            for cue in cues
            if not any(other in cue for other in cues if other != cue)
        ]
        return cls(postings, cues, template_count, term_count, max_length)

    def match(
        self,
        passages: DataFrame,
        min_similarity: float = 0.0,
        windowed: Column | None = None,
    ) -> DataFrame:
        """Return the ``license`` of every template that reaches ``min_similarity`` for each distinct ``text``.

        ``passage`` is the hash of the text, ``similarity`` is the cosine similarity, and ``is_named`` indicates whether
        the text contains all of the template's names. Where ``windowed`` is true, the text's windows are scored too,
        each only against the licence it was extracted for, so that a bare licence name is not mistaken for a notice.
        Each text is tokenised once, and each distinct term sequence is scored once.
        """
        windowed = lit(False) if windowed is None else windowed
        passages = passages.groupBy("text").agg(bool_or(windowed).alias("windowed"))
        normalized_text = _join_terms(_terms("text")).alias("spelt")
        passages = materialize(
            passages.select(
                xxhash64("text").alias("passage"), normalized_text, "windowed"
            )
        )
        windows = materialize(self._windows(passages.where("windowed")))
        runs = passages.drop("windowed").unionByName(windows, allowMissingColumns=True)
        runs = runs.withColumn("run", xxhash64("spelt", "cut_for"))

        matches = self._cosines(runs.drop("passage")).where(
            col("similarity") >= min_similarity
        )
        has_all_names = forall("names", lambda name: col("spelt").contains(name))
        return (
            join_summary(runs, matches, ["run"])
            .join(
                self._lookup("term = cue", "template", "license", "names"), "template"
            )
            .select("passage", "license", "similarity", has_all_names.alias("is_named"))
        )

    def _cosines(self, runs: DataFrame) -> DataFrame:
        """Compute the cosine similarity of each distinct ``run`` (term sequence) to each ``template`` sharing a term.

        All steps reuse a single shuffle on ``run``.
        """
        terms = runs.dropDuplicates(["run"]).select(
            "run", "cut_for", explode(_split_terms("spelt")).alias("term")
        )
        weight = _tf_idf(col("count"), coalesce("spread", lit(0)), self.template_count)
        return (
            terms.groupBy("run", "cut_for", "term")
            .count()
            .join(
                self._lookup("template = first_template", "term", "spread"),
                "term",
                "left",
            )
            .withColumn(
                "share",
                weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("run"))),
            )
            .join(
                self._lookup("true", "term", "template", "license", "unit_weight"),
                "term",
            )
            .where("cut_for IS NULL OR cut_for = license")
            .groupBy("run", "template")
            .agg(
                F.round(F.sum(col("share") * col("unit_weight")), 9).alias("similarity")
            )
        )

    def _windows(self, passages: DataFrame) -> DataFrame:
        """Return the windows of each ``passage``: their normalised text (``spelt``) and target licence (``cut_for``)."""
        terms = col("terms")
        start = col("place") - col("offset")
        # Split into chunks that overlap by the longest template's length, so that each cue row carries only its chunk
        # rather than every term of a long passage.
        chunk_starts = sequence(
            lit(1), greatest(size(terms) - self.longest, lit(1)), lit(self.longest)
        )
        chunks = transform(
            chunk_starts,
            lambda chunk_start: F.slice(terms, chunk_start, 2 * self.longest),
        )
        window_text = _join_terms(F.slice(terms, start + 1, col("length")))
        return (
            passages.select(
                "passage", explode(array(_split_terms("spelt"))).alias("terms")
            )
            .select("passage", explode(chunks).alias("terms"))
            .select("*", posexplode(terms).alias("place", "term"))
            .join(
                self._lookup("term = cue", "term", "license", "length", "offsets"),
                "term",
            )
            .withColumn("offset", explode("offsets"))
            .where(start.between(0, size(terms) - col("length")))
            .select(
                "passage", window_text.alias("spelt"), col("license").alias("cut_for")
            )
        )

    def _lookup(self, condition: str, *columns: str) -> DataFrame:
        """Return filtered postings with a broadcast hint if the total term count is small, else a rebalance hint."""
        postings = self.postings.where(condition).select(*columns)
        return postings.hint(
            "broadcast" if self.term_count <= BROADCAST_ROWS else "rebalance"
        )


def _tf_idf(term_frequency: Column, spread: Column, template_count: int) -> Column:
    return (1 + log(term_frequency)) * (1 + log((1 + template_count) / (1 + spread)))


def _terms(text: str | Column) -> Column:
    """Tokenise text into lowercase words and numbers, normalising versions such as 2.0 to 2."""
    return regexp_extract_all(
        regexp_replace(lower(text), r"(?<=[0-9])\.0\b", ""), lit(_TERM_PATTERN), 0
    )


def _join_terms(terms: Column) -> Column:
    """Join terms with spaces and pad both ends, so that substring checks match only whole terms."""
    return concat(lit(" "), array_join(terms, " "), lit(" "))


def _split_terms(column_name: str) -> Column:
    return split(trim(column_name), " ")
