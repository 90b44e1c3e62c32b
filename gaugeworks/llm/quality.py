"""Reject junk texts by rules whose thresholds follow the corpus.

What is usual differs between languages and sources: a forum has shorter words
and more symbols than a book.  So each (language, source) group gets its own
bounds, read from mergeable quantile sketches of its texts, and the texts are
then joined with the bounds of their group.  The fewer texts a group has, the more
the merged sketch of its language counts.  Everything is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.words import BLANKS, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
REPEATED_PERCENT = 50

# A text is unusual if a measure lies further outside the middle half of its
# group than SPREADS times that half's width plus the slack given here.
SPREADS = 4.0
MEASURES = {"word_length": 1.0, "symbol_share": 0.05, "dup_line_share": 0.4}
# The language counts as much as this many texts of the group, so bounds move steadily as a group grows.
LANGUAGE_WEIGHT = 20


def _covered(hashes: Column) -> Column:
    """Number of words in three-word windows that occur twice or more, from the windows' hashes."""
    by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, other: other.h.eqNullSafe(x.h)
    again = lambda windows: F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
    repeated = F.get(F.transform(F.array(by_hash), again), F.lit(0))  # sorts once, not once per window
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x.i)),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a.n + F.least(F.lit(3), i - a.last)).alias("n"), i.alias("last")),
        lambda a: a.n)
    # Most texts repeat nothing, which a hash set tells without sorting.
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)


def measure_texts(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct of exact counts over the whole text; NULL counts as empty.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those that equal an earlier
    one; ``n_repeat_words``, words in three-word windows found twice or more in
    the text.  Other columns pass through.  Store the result before filtering on
    it, or Spark works the counts out again for the filter.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    symbols = F.char_length(whole) - F.char_length(F.translate(whole, SYMBOLS, ""))
    held = [docs[c] for c in docs.columns if c != into]
    w, line, window = (F.col(f"{into} {name}") for name in ("words", "lines", "windows"))  # free of the table's own names
    split = docs.select(*held, words(docs[text]).alias(f"{into} words"), lines.alias(f"{into} lines"), symbols.alias(f"{into} symbols"))
    pairs = F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b))
    windows = F.slice(F.zip_with(pairs, F.slice(w, F.lit(3), F.size(w)), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.size(w) - 2)
    hashed = split.select("*", F.when(F.size(w) > 3, windows).alias(f"{into} windows"))
    count = lambda c, name: c.cast("long").alias(name)
    return hashed.select(*held, F.struct(
        count(F.size(w), "n_words"),
        count(F.char_length(F.array_join(w, "")), "word_chars"),
        count(F.col(f"{into} symbols"), "n_symbols"),
        count(F.size(line), "n_lines"),
        count(F.size(line) - F.size(F.array_distinct(line)), "n_dup_lines"),
        count(_covered(window), "n_repeat_words")).alias(into))


def _shares(m: Column) -> dict[str, Column]:
    least = F.greatest(m.word_chars, F.lit(1))
    return {"word_length": m.word_chars / F.greatest(m.n_words, F.lit(1)),
            "symbol_share": m.n_symbols / least,
            "dup_line_share": m.n_dup_lines / F.greatest(m.n_lines, F.lit(1))}


def group_bounds(measured: DataFrame, lang: str, source: str, m: str) -> DataFrame:
    """Lowest and highest usual value of each measure per language and source."""
    shares = _shares(measured[m])
    sketches = measured.where(measured[m].n_words >= MIN_WORDS).groupBy(
        measured[lang].alias("lang"), measured[source].alias("source")).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(shares[k]).alias(k) for k in MEASURES))
    by_lang = sketches.groupBy(F.col("lang").alias("of")).agg(*(F.kll_merge_agg_double(k).alias(f"all_{k}") for k in MEASURES))
    both = sketches.join(by_lang, sketches.lang.eqNullSafe(by_lang.of))
    own = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    quantile = F.kll_sketch_get_quantile_double
    bounds = []
    for k, slack in MEASURES.items():
        low, high = (own * quantile(k, F.lit(q)) + (1 - own) * quantile(f"all_{k}", F.lit(q)) for q in (0.25, 0.75))
        room = SPREADS * (high - low) + slack
        bounds.append(F.struct((low - room).alias("low"), (high + room).alias("high")).alias(k))
    return both.select(F.col("lang").alias("bounds of lang"), F.col("source").alias("bounds of source"), F.struct(*bounds).alias("bounds of measures"))


def judge_quality(measured: DataFrame, lang: str = "lang", source: str = "source", measures: str = "measures",
                  into: str = "quality") -> DataFrame:
    """Add a struct of ``base_failed`` and ``kept`` to rows measured by ``measure_texts``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    windows.  ``kept``: not failed, and every measure within the bounds of the
    row's language and source.  NULL languages and sources are groups of their
    own; repeated rows are judged alike; no row is dropped.  Other columns pass
    through.  The measures are read twice, so they should be stored.
    """
    bounds = group_bounds(measured, lang, source, measures)
    joined = measured.join(bounds, measured[lang].eqNullSafe(bounds["bounds of lang"]) & measured[source].eqNullSafe(bounds["bounds of source"]), "left")
    m = measured[measures]
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > REPEATED_PERCENT * m.n_words)
    usual = F.lit(True)
    for k, share in _shares(m).items():
        usual &= F.coalesce(share.between(bounds["bounds of measures"][k].low, bounds["bounds of measures"][k].high), F.lit(True))
    verdict = F.struct(failed.alias("base_failed"), (~failed & usual).alias("kept"))
    return joined.select(*(measured[c] for c in measured.columns if c != into), verdict.alias(into))
