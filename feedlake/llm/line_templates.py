"""Repeated lines across documents, recognised by templates whatever their variable fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import mark_possible, possibly_among, saved, unused_name

# Stands for a field that varies: any token with a digit.
FIELD = "<*>"
# A space-separated token with letters and no digit.
WORD = r"(?<![^ ])[^ 0-9\p{L}]*+\p{L}[^ 0-9]*+(?![^ ])"


def mask_fields(line: Column) -> Column:
    """A trimmed line with ``FIELD`` in place of every space-separated token that holds a digit.

    Lines without a ``WORD``, such as rows of figures, stay as they are: only their exact text says what they are.
    """
    masked = F.regexp_replace(F.trim(line), "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", FIELD)
    return F.when(line.rlike("[0-9]") & line.rlike(WORD), masked).otherwise(F.trim(line))


def masked_lines(docs: DataFrame, doc: Column, text: Column, leading_tokens: int) -> DataFrame:
    """Every line with a visible character: ``doc``, ``number``, ``masked`` text, its hash ``whole``, and its ``leaf`` in the tree.

    Only a line that has words and more tokens than the leading ones has a leaf; another is known by its masked text alone.
    """
    lines = docs.select(doc.alias("doc"), F.posexplode(F.split(text, "\n", -1)).alias("number", "line"))
    lines = lines.where(F.col("line").rlike(r"[^\s\p{Z}]")).select("doc", "number", mask_fields(F.col("line")).alias("masked"))
    spaces = F.length("masked") - F.length(F.replace("masked", F.lit(" ")))
    leaf = F.xxhash64(spaces, F.substring_index("masked", " ", leading_tokens))
    return lines.withColumns({"whole": F.xxhash64("masked"), "leaf": F.when((spaces >= leading_tokens) & F.col("masked").rlike(WORD), leaf)})


def word_templates(lines: DataFrame, leaves: DataFrame, agreement: float, least_lines: int, least_words: int) -> DataFrame:
    """Templates whose fields are words: ``whole`` (hash of a masked line) and its ``template``.

    Of the tokens of a line, those stay that ``least_lines`` different lines of its leaf have in the same place; the others vary. The line
    has a template if at least ``agreement`` of its tokens stay, and ``least_words`` of these are words. ``leaves`` has the leaves to look into.
    """
    different = lines.join(leaves, "leaf").groupBy("leaf", "whole").agg(F.first("masked").alias("masked"))
    tokens = F.split("masked", " ")
    parts = different.select("leaf", "whole", F.size(tokens).alias("tokens"), F.posexplode(tokens).alias("place", "token"))
    parts = saved(parts.select("whole", "tokens", F.xxhash64("leaf", "place", "token").alias("part"), F.col("token").rlike(r"\p{L}").cast("int").alias("word")))
    frequent = saved(parts.groupBy("part").count().where(F.col("count") >= least_lines).select("part"))
    kept = parts.join(frequent, "part").groupBy("whole", "tokens").agg(F.array_sort(F.collect_list("part")).alias("kept"), F.sum("word").alias("words"))
    enough = (F.size("kept") >= agreement * F.col("tokens")) & (F.col("words") >= least_words)
    return saved(kept.where(enough).select("whole", F.xxhash64("kept").alias("template")))


def _shown_before(lines: DataFrame, key: str, least_documents: int) -> DataFrame:
    """``doc`` and ``number`` of the lines whose ``key`` a smaller ``doc`` has, if ``least_documents`` have it."""
    found = [F.min("doc").alias("owner"), F.max("doc").alias("last"), *([F.countDistinct("doc").alias("documents")] if least_documents > 2 else [])]
    owners = lines.groupBy(key).agg(*found).where("owner <> last")
    owners = saved((owners.where(F.col("documents") >= least_documents) if least_documents > 2 else owners).select(key, "owner"))
    return possibly_among(lines, key, owners).join(owners, key).where("doc <> owner").select("doc", "number")


def drop_repeated_lines(
    docs: DataFrame, id_col: str, text_col: str, into: str, leading_tokens: int = 3, agreement: float = 0.7, least_documents: int = 20, least_words: int = 8
) -> DataFrame:
    """Drop every line that an earlier document has already shown, whatever its numbers.

    Lines are equal if their texts are, with space-separated tokens that hold digits taken as variable. Lines without a word that has
    letters and no digit, such as rows of figures, are only equal to the same text. Beyond that, lines are parsed by a tree of fixed
    depth: first by their number of tokens, then by their leading ones. Under a leaf, lines that agree in most places form a template, and their other *words* vary
    too. As sentences may differ in the one word that matters, such a template needs ``least_words`` fixed words and
    ``least_documents`` documents.
    What recurs across documents stays in the one with the smallest id and is dropped everywhere else, so that no passage leaves the corpus altogether.

    Adds a struct ``into`` of ``text`` (the lines that stay), ``n_lines`` and ``dropped`` (numbers of the
    dropped lines, from 0), which replaces a column of that name. Blank lines stay, and so do repeats inside one document. A null text stays null and has no lines; an empty one has one.
    Documents without an id come first in order. Repeated rows count as one document and are treated alike.
    """
    doc_hash, dropped, possible = (unused_name(docs, name) for name in ("doc_hash", "dropped_lines", "has_dropped_lines"))
    # The hash tells apart documents that share an id.
    named = docs.withColumn(doc_hash, F.xxhash64(docs[id_col], docs[text_col]))
    doc = F.struct(F.col(id_col).alias("id"), F.col(doc_hash).alias("hash"))
    known = saved(masked_lines(named, doc, F.col(text_col), leading_tokens).select("doc", "number", "whole", "leaf"))

    # Texts are read again only where enough different lines share a leaf.
    leaves = known.where("leaf IS NOT NULL").groupBy("leaf").agg(F.count("*").alias("lines"), F.min("whole").alias("least"), F.max("whole").alias("most"))
    leaves = saved(leaves.where((F.col("lines") >= least_documents) & (F.col("least") != F.col("most"))).select("leaf"))
    holders = saved(possibly_among(known, "leaf", leaves).select(F.col("doc.hash").alias(doc_hash)).distinct())
    lines = masked_lines(possibly_among(named, doc_hash, holders), doc, F.col(text_col), leading_tokens)
    templates = word_templates(possibly_among(lines, "leaf", leaves), leaves, agreement, least_documents, least_words)
    in_templates = saved(possibly_among(known, "whole", templates).join(templates, "whole").select("doc", "number", "template"))

    repeats = _shown_before(known, "whole", 2).unionByName(_shown_before(in_templates, "template", least_documents))
    repeats = repeats.groupBy("doc").agg(F.array_sort(F.collect_set("number")).alias(dropped))
    repeats = saved(repeats.select(F.col("doc.hash").alias(doc_hash), F.struct("doc.id", dropped).alias(dropped)))

    # Only documents that may lose lines are shuffled.
    marked = mark_possible(named, doc_hash, repeats, possible)
    found = repeats.withColumnRenamed(doc_hash, possible)
    same = (F.col(doc_hash) == found[possible]) & F.col(id_col).eqNullSafe(F.col(f"{dropped}.id"))
    changed = marked.where(F.col(possible)).drop(possible).join(found, same, "left").drop(possible)
    unchanged = marked.where(~F.col(possible)).drop(possible).withColumn(dropped, F.lit(None).cast(found.schema[dropped].dataType))
    numbers = F.coalesce(F.col(f"{dropped}.{dropped}"), F.expr("CAST(array() AS array<int>)"))
    all_lines = F.split(text_col, "\n", -1)
    kept = F.when(F.size(numbers) == 0, F.col(text_col)).otherwise(
        F.array_join(F.filter(all_lines, lambda line, number: ~F.array_contains(numbers, number)), "\n")
    )
    result = F.struct(kept.alias("text"), F.when(F.col(text_col).isNull(), 0).otherwise(F.size(all_lines)).alias("n_lines"), numbers.alias("dropped"))
    return changed.unionByName(unchanged).withColumn(into, result).drop(doc_hash, dropped)
