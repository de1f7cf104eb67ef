"""Licence detection with built-in Spark functions: TF-IDF cosine matching of templates, then directory inheritance.

A *passage* is any sentence, line, paragraph or comment block anywhere in a file, or the full text of a licence file.
It matches a template if it meets the similarity threshold and contains the template's anchor term, or *cue*: its long
word with the highest document frequency across templates. A template-length window around each cue is also compared,
so other words on the line cannot mask a notice. A match is attributed to the template's licence only if the name and
version agree, and is otherwise reported as unknown. Passages are deduplicated across files before scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    inline,
    lit,
    lower,
    position,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from setsearch.llm.license_index import TemplateIndex
from setsearch.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    UNKNOWN_LICENSE,
    default_templates,
)
from setsearch.runtime import join_summary, materialize

_LICENCE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_.](?!(py|js|ts|go|rs|rb|java|c|h|cpp)$)[a-z0-9]+)*$"
_BLANK_LINE_PATTERN = r"\n[ \t\r#*/;%-]*+\n"
# Do not split sentences before a number, as in "v. 2.0".
_SENTENCE_END_PATTERN = r"[.!?]\s++(?![0-9])"
_NEGATION_PATTERN = r"\b(not|never|no longer)\s+(covered\s+by|(licen[cs]ed|released|distributed)\s+under)\b([^.;,\n]|\.\d)*+"
# Sentinel start offset for the full text of a licence file, so that it sorts before the file's other passages.
_WHOLE_TEXT = 0
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+[#*/;%-].*+\R?+)++"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.75
) -> DataFrame:
    """Detect the licence of each row of ``files`` (``doc_id``, ``repo``, ``path``, ``text``).

    Returns the first three columns plus ``license``, ``similarity``, ``origin`` and ``license_path``, the file that
    declares the licence. A regular file gets its best match (origin ``header``). A licence file may quote other
    licences, so it gets its full-text match, falling back to the first licence it declares and then to unknown (origin
    ``license file``). Other files inherit from the nearest ancestor directory in their ``repo`` that has a licence file
    (origin ``inherited``); if there is none, all four columns are null. Negations such as "not licensed under" are
    ignored. Ties are broken alphabetically by licence, then path. Rows with a null ``repo`` or ``path`` neither inherit
    nor propagate a licence, null text matches nothing, and duplicate rows are preserved.

    ``templates`` has ``license`` and ``text`` columns, and may list the ``names`` that a match must contain. These
    default to the terms of the licence id that appear in the text. ``license_templates.load_templates_with_full_texts``
    adds a folder of full licence texts to the built-in templates.
    """
    index = TemplateIndex.of(
        default_templates(files.sparkSession) if templates is None else templates
    )
    path = array_join(
        F.filter(split("path", "/"), lambda segment: ~segment.isin("", ".")), "/"
    )
    is_licence_file = coalesce(col("path").rlike(_LICENCE_FILE_PATTERN), lit(False))
    derived_columns = {
        "is_licence_file": is_licence_file,
        "passages": _extract_passages(col("text"), is_licence_file, index.cues),
    }
    files = files.select(
        "doc_id", "repo", path.alias("path"), lower("text").alias("text")
    )
    files = materialize(files.withColumns(derived_columns).drop("text"))

    # Files with identical passages share a join key and are resolved once. Files without any get per-file keys to
    # avoid skew.
    join_key = when(size("passages") > 0, xxhash64("passages")).otherwise(
        xxhash64("doc_id", "repo", "path")
    )
    files = files.withColumn("evidence", join_key)
    passages = files.select("evidence", inline("passages"))
    matches = index.match(
        passages, min_similarity, windowed=col("start") != _WHOLE_TEXT
    )
    matches = matches.withColumn(
        "license", when(col("is_named"), col("license")).otherwise(UNKNOWN_LICENSE)
    )
    passages = passages.select(
        "evidence", "start", xxhash64("text").alias("passage")
    ).distinct()
    passage_matches = join_summary(
        passages, _select_best_match(matches, ["passage"]), ["passage"]
    )
    best_matches = _select_best_match(
        passage_matches,
        ["evidence"],
        col("license") == ALL_RIGHTS_RESERVED,
        col("start"),
    )
    scanned_files = join_summary(
        files.drop("passages"), best_matches, ["evidence"], "left"
    )
    license_with_fallback = coalesce(
        "license", when(col("is_licence_file"), UNKNOWN_LICENSE)
    )
    return _inherit_directory_licenses(
        materialize(scanned_files.withColumn("license", license_with_fallback))
    )


def _extract_passages(text: Column, is_licence_file: Column, cues: list[str]) -> Column:
    """Extract the passages that contain a cue, as structs of ``text`` (with negations removed) and ``start``.

    The ``start`` offset is only computed for licence files.
    """

    def has_cue(passage: Column) -> Column:
        return array_contains(
            array(lit(False), *(passage.contains(cue) for cue in cues)), True
        )

    def to_struct(passage: Column, start: Column) -> Column:
        return struct(
            regexp_replace(passage, _NEGATION_PATTERN, "").alias("text"),
            start.alias("start"),
        )

    full_text = when(
        is_licence_file, array(to_struct(text, lit(_WHOLE_TEXT)))
    ).otherwise(array())
    comment_blocks = regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0)
    parts = F.filter(
        concat(split(text, "\n"), split(text, _BLANK_LINE_PATTERN), comment_blocks),
        has_cue,
    )
    parts = flatten(
        transform(
            parts, lambda part: array_append(split(part, _SENTENCE_END_PATTERN), part)
        )
    )
    parts = array_distinct(F.filter(parts, has_cue))
    parts = transform(
        parts,
        lambda part: to_struct(
            part, when(is_licence_file, position(part, text)).otherwise(1)
        ),
    )
    return when(has_cue(text), concat(parts, full_text)).otherwise(array())


def _select_best_match(
    matches: DataFrame,
    keys: list[str],
    *order_by: Column,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Return the best match for each key, keeping the extra columns listed in ``carried``.

    Matches are ranked by ``order_by`` ascending, then by licence (known, unknown, all rights reserved), then by
    similarity descending.
    """
    sort_keys = (
        *order_by,
        col("license") == ALL_RIGHTS_RESERVED,
        col("license") == UNKNOWN_LICENSE,
        -col("similarity"),
    )
    fields = ("license", "similarity", *carried)
    best = matches.groupBy(*keys).agg(F.min(struct(*sort_keys, *fields)).alias("best"))
    return best.select(*keys, *(f"best.{name}" for name in fields))


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Fill in missing licences from the nearest ancestor directory that has a licence file.

    Each distinct directory is joined to the licence files through its ancestors, then joined back to its own files.
    """
    segments = split("path", "/")
    files = files.withColumn("directory", F.slice(segments, 1, size(segments) - 1))
    license_files = files.where("is_licence_file")
    license_files = license_files.withColumnsRenamed(
        {"directory": "ancestor", "path": "license_path"}
    )
    license_files = _select_best_match(
        license_files,
        ["repo", "ancestor"],
        col("similarity").isNull(),
        carried=("license_path",),
    )

    ancestors = transform(
        sequence(lit(0), size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    directory_ancestors = (
        files.select("repo", "directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    candidates = join_summary(directory_ancestors, license_files, ["repo", "ancestor"])
    nearest = _select_best_match(
        candidates, ["repo", "directory"], -size("ancestor"), carried=("license_path",)
    )
    inherited = struct(
        "license", "similarity", lit("inherited").alias("origin"), "license_path"
    )
    nearest = nearest.select("repo", "directory", inherited.alias("inherited"))

    origin = when(col("is_licence_file"), "license file").otherwise("header")
    declared = struct(
        "license",
        "similarity",
        origin.alias("origin"),
        col("path").alias("license_path"),
    )
    resolved = when(col("license").isNotNull(), declared).otherwise(col("inherited"))
    files = join_summary(files, nearest, ["repo", "directory"], "left").withColumn(
        "found", resolved
    )
    return files.select("doc_id", "repo", "path", "found.*")
