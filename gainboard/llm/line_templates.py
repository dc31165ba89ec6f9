"""Remove boilerplate lines that match a template recurring across documents.

Lines are grouped as in a fixed-depth log parse tree (He et al., "Drain", 2017): the token count and the
leading tokens select a leaf, and fields that vary within a leaf become wildcards. Unlike Drain, fields are
classified by aggregate counts rather than line by line, so the result is order-independent and no task
has to hold an entire leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainboard.llm.expressions import let
from gainboard.llm.steps import store, row_struct
from gainboard.llm.text import WORD_PATTERN
from gainboard.operators.skew import join_lookup

WILDCARD = "<*>"
# Numbers, dates, IDs, email addresses and URLs are masked in any position. A line with only such
# tokens, e.g. a row of figures, is left unmasked and only matches its own duplicates.
VARIABLE = "[0-9@]|://"
_FIXED_TOKEN = rf"(?<!\S)(?!\S*(?:{VARIABLE}))\S"

# Shingle width used for near-duplicate detection. One differing field changes this many shingles.
_SHINGLE_WORDS = 5

_LINE_KEYS = ["text_key", "line_number"]


@dataclass(frozen=True)
class TemplateRules:
    """Settings for extracting line templates and classifying them as boilerplate.

    A template is frequent if it occurs in at least `min_texts` texts; exact duplicates count once. It keeps
    the first `depth` tokens. Tokens that don't match `VARIABLE` become wildcards only if a `similarity`
    fraction of the fields, and at least `min_fields`, match those of other texts.

    Near duplicates share almost all their lines, so dropping every frequent line would empty them. A line
    must therefore also be `contrast` times as frequent as its document's body. This applies only if shared
    content covers at least `body_share` of the text and `body_chars` characters. Two texts that overlap by
    8/9 have a Jaccard similarity of 0.8, so near-duplicate removal keeps one of them.
    """

    min_texts: int = 5
    depth: int = 2
    similarity: float = 0.6
    min_fields: int = 4
    contrast: float = 3.0
    body_chars: int = 200
    body_share: float = 8 / 9


def remove_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each row's `doc_id`, cleaned `text`, `n_dropped` and `dropped` (0-based line numbers and templates).

    Lines are split on `\\n`. Lines without words are kept, and null text stays null. The result depends
    only on the texts, so IDs may be null or duplicated.
    """
    cleaned = _clean_documents(docs.select("doc_id", "text"), rules)
    return cleaned.selectExpr(
        "row.doc_id", "rest AS text", "bigint(size(dropped)) AS n_dropped", "dropped"
    )


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return all columns of `docs` with cleaned text, dropping rows that contained only boilerplate."""
    retained = _clean_documents(docs, rules).where(
        (F.size("dropped") == 0) | F.col("rest").rlike(WORD_PATTERN)
    )
    return retained.select(
        F.col("row").withField("text", F.col("rest")).alias("row")
    ).select("row.*")


def _clean_documents(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each document as a `row` struct, with its `dropped` lines and its cleaned text in `rest`."""
    boilerplate = _find_boilerplate_lines(
        _extract_templates(_lines_in_frequent_leaves(docs, rules), rules), rules
    )
    keyed = docs.select(row_struct(), "doc_id", F.xxhash64("text").alias("text_key"))
    joined = join_lookup(keyed, boilerplate, ["text_key"], "left", spread_by=["doc_id"])
    text = F.col("row.text")
    cleaned_text = F.when(F.isnull("dropped"), text).otherwise(
        _remove_lines(text, F.col("dropped.line_number"))
    )
    return joined.select(
        "row",
        cleaned_text.alias("rest"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )


def _find_boilerplate_lines(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return `text_key` and `dropped` for each text with at least one boilerplate line."""
    template_counts = store(
        lines.groupBy("template_key").agg(F.countDistinct("text_key").alias("texts"))
    )
    lines = join_lookup(lines, template_counts, ["template_key"], spread_by=_LINE_KEYS)
    line_struct = F.struct("agreement", "chars", "texts", "line_number", "template")
    by_text = lines.groupBy("text_key", "text_chars").agg(
        F.collect_list(line_struct).alias("lines")
    )

    def filter_frequent_lines(threshold: Column) -> Column:
        frequent = F.filter("lines", lambda line: line["texts"] >= threshold)
        return F.sort_array(
            F.transform(
                frequent, lambda line: line.dropFields("agreement", "chars", "texts")
            )
        )

    dropped = let(
        F.greatest(F.lit(rules.min_texts), rules.contrast * _body_agreement(rules)),
        filter_frequent_lines,
    )
    return store(
        by_text.select("text_key", dropped.alias("dropped")).where("size(dropped) > 0")
    )


def _body_agreement(rules: TemplateRules) -> Column:
    """Estimate how many texts share a text's body: the highest agreement at which `lines` cover the body size."""

    def accumulate(acc: Column, line: Column) -> Column:
        updated = F.struct(
            (acc["missing"] - line["chars"]).alias("missing"),
            line["agreement"].alias("agreement"),
        )
        return F.when(acc["missing"] > 0, updated).otherwise(acc)

    required_chars = f"greatest(text_chars * {rules.body_share}D, {rules.body_chars})"
    initial = F.expr(f"struct({required_chars} AS missing, 0L AS agreement)")
    sorted_lines = F.sort_array("lines", asc=False)
    return F.aggregate(
        sorted_lines,
        initial,
        accumulate,
        lambda acc: F.when(acc["missing"] <= 0, acc["agreement"]),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: F.get(lines, index)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)


def _tokenize_line() -> Column:
    return F.regexp_extract_all("line", F.lit(WORD_PATTERN), 0)


def _mask_variable_token(token: Column) -> Column:
    return F.when(F.col("has_fixed") & token.rlike(VARIABLE), WILDCARD).otherwise(token)


def _lines_in_frequent_leaves(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return lines whose leaf occurs in at least `min_texts` texts; only these can have a frequent template."""
    keyed = texts.select(
        F.xxhash64("text").alias("text_key"),
        F.length("text").alias("text_chars"),
        "text",
    )
    lines = keyed.select(
        "text_key",
        "text_chars",
        F.posexplode(F.split("text", "\n")).alias(_LINE_KEYS[1], "line"),
    )
    leading_tokens = [
        _mask_variable_token(F.get("tokens", position))
        for position in range(rules.depth)
    ]
    lines = lines.where(F.col("line").rlike(WORD_PATTERN))
    lines = lines.withColumns(
        {"tokens": _tokenize_line(), "has_fixed": F.col("line").rlike(_FIXED_TOKEN)}
    )
    lines = lines.withColumn(
        "leaf", F.xxhash64(F.size("tokens"), *leading_tokens)
    ).drop("tokens")
    leaf_counts = lines.groupBy("leaf").agg(F.countDistinct("text_key").alias("texts"))
    frequent_leaves = store(
        leaf_counts.where(F.col("texts") >= rules.min_texts).select("leaf")
    )
    return store(
        join_lookup(lines, frequent_leaves, ["leaf"], spread_by=_LINE_KEYS).distinct()
    )


def _extract_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Compute each line's `template` and `agreement`, the minimum document frequency of its most common fields.

    `chars` estimates how many of the line's characters, including the newline, those documents share verbatim.
    """
    line_cols = [*_LINE_KEYS, "text_chars", "chars", "verbatim"]
    lines = lines.withColumns(
        {"chars": F.length("line") + 1, "wording": F.xxhash64("line")}
    )
    verbatim_counts = lines.groupBy("wording").agg(
        F.countDistinct("text_key").alias("verbatim")
    )
    duplicate_lines = store(verbatim_counts.where(F.col("verbatim") > 1))
    fields = join_lookup(
        lines, duplicate_lines, ["wording"], "left", spread_by=_LINE_KEYS
    )
    fields = fields.select(
        *line_cols,
        "leaf",
        "has_fixed",
        F.posexplode(_tokenize_line()).alias("place", "token"),
    )
    fields = fields.withColumn("token", _mask_variable_token(F.col("token")))
    fields = fields.withColumn("field", F.xxhash64("leaf", "place", "token")).drop(
        "leaf"
    )
    field_counts = fields.groupBy("field").agg(
        F.countDistinct("text_key").alias("texts")
    )
    frequent_fields = store(field_counts.where(F.col("texts") >= rules.min_texts))
    fields = join_lookup(
        fields, frequent_fields, ["field"], "left", spread_by=_LINE_KEYS
    ).fillna(0, "texts")
    sorted_fields = F.sort_array(F.collect_list(F.struct("place", "token", "texts")))
    lines = fields.groupBy(*line_cols).agg(sorted_fields.alias("fields"))

    n_fields = F.size("fields")
    n_required = F.least(
        n_fields,
        F.greatest(F.ceil(n_fields * rules.similarity), F.lit(rules.min_fields)),
    ).cast("int")
    lines = lines.withColumn(
        "agreement", F.element_at(F.sort_array("fields.texts", asc=False), n_required)
    )
    # A frequent token is still masked if it is much less frequent than the line's other fields.
    words_sql = f"transform(fields, field -> if(2 * field.texts >= agreement, field.token, '{WILDCARD}'))"
    n_differing_sql = f"if(2 * verbatim >= agreement, 0, size(words) - size(array_remove(words, '{WILDCARD}')))"
    shared_chars = F.expr(
        f"chars * greatest(1 - {_SHINGLE_WORDS} * {n_differing_sql} / size(words), 0)"
    )
    lines = lines.withColumn("words", F.expr(words_sql))
    lines = lines.withColumns(
        {"template": F.array_join("words", " "), "chars": shared_chars}
    ).drop("fields", "words")
    return store(lines.withColumn("template_key", F.xxhash64("template")))
