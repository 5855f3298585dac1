"""Language of web pages from several kinds of evidence.

* the words and letters of the main text, against counts from texts of known
  language;
* the language the page's markup declares, as reliable as it proves to be;
* what is usual for the page's host. Hosts with few pages lean on their address
  suffix, and rare suffixes on all pages.

A first guess from the text alone is summed per host, suffix and declared
language. These grouped sums, without the page's own guess, give the priors and
the reliability of declarations, and Bayes' rule joins them with the text.

Beside the languages learned from texts, every page may be in another one. It
reads like the mean of the learned ones, but may have letters that none of them
has. If it is the likeliest, the page is in the language it declares.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.dom import read_page
from ledgerline.llm.page_text import fit_blocks, labelled_pages, main_text
from ledgerline.llm.storage import cut_lineage, ship_package
from ledgerline.llm.text_stats import bind

WORDS_EACH = 2000
USUAL = 5000  # words or letters that the mean of all languages counts for in each
# Log chance of a letter that no learned language has, in those languages and in another one.
UNSEEN, FOREIGN = math.log(1e-6), math.log(1e-2)
STRENGTH = 5.0  # pages that a level of the hierarchy counts for in the one below


@dataclass(frozen=True)
class TextModel:
    """For each word, and for each letter, its log chance in each language and, last, in any other."""

    languages: list[str]
    words: dict[str, list[float]]
    letters: dict[str, list[float]]

    def likelihood(self, text: str, most: float = 30.0) -> list[float]:
        """Log likelihood per language and, last, of another one, the best at zero; empty if the text has no known word
        and no letter. Neighbouring words are not independent evidence, so a text counts for at most ``most`` of its
        words and letters."""
        total = [0.0] * (len(self.languages) + 1)
        text = text.lower()
        count = 0
        for table, signs in (self.words, text.split()), (self.letters, text):
            for sign, n in Counter(signs).items():
                row = table.get(sign)
                if not row and table is self.letters and sign.isalpha():
                    row = [UNSEEN] * len(self.languages) + [FOREIGN]
                if row:
                    count += n
                    for i, x in enumerate(row):
                        total[i] += n * x
        best = max(total)
        return [(x - best) * min(1.0, most / count) for x in total] if count else []


def _count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the texts of a batch have each word and each letter, by language."""
    for batch in batches:
        counts: dict[tuple[str, bool], Counter] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.lower().split()
            counts.setdefault((lang, True), Counter()).update(words)
            counts.setdefault((lang, False), Counter()).update("".join(words))
        rows = [(*kind, sign, n) for kind, signs in counts.items() for sign, n in signs.items()]
        types = pa.string(), pa.bool_(), pa.string(), pa.int64()
        columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "is_word", "sign", "n"])


def _log_chances(counts: dict[str, dict[str, int]]) -> dict[str, list[float]]:
    """Log chance of every sign in each language, from its counts by language, and its mean chance.

    Each language starts from the mean of all, so one with little text never gives a sign it lacks a higher chance than
    the languages that have it.
    """
    sums = {lang: sum(c.values()) for lang, c in counts.items()}
    chances = {}
    for s in set().union(*counts.values()):
        usual = sum(c.get(s, 0) / max(sums[lang], 1) for lang, c in counts.items()) / len(counts)
        chances[s] = [math.log((c.get(s, 0) + USUAL * usual) / (sums[lang] + USUAL)) for lang, c in counts.items()]
        chances[s].append(math.log(usual))
    return chances


def fit_texts(docs: DataFrame, most: int = 1000) -> TextModel:
    """Learn from at most ``most`` texts (``doc_id``, ``text``, ``lang``) of every language, drawn by a hash of the id.

    Keeps the ``WORDS_EACH`` most frequent words, and as many letters, of each language. Every occurrence counts, as it
    does in a page. Texts without a language are left out.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # The smallest hash in each of ``most`` ranges: found in every task before anything is shuffled.
    hashed = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    ranges = hashed.groupBy("lang", F.pmod("hash", F.lit(most)).alias("range"))
    drawn = ranges.agg(F.min_by("doc_id", F.struct("hash", "doc_id")).alias("doc_id")).select("doc_id", "lang")
    sample = known.join(F.broadcast(drawn), ["doc_id", "lang"])  # bounded by ``most`` ids of each language
    signs = sample.select("lang", "text").mapInArrow(_count_signs, "lang string, is_word boolean, sign string, n long")
    rank = F.row_number().over(Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "sign"))
    top = signs.groupBy("lang", "is_word", "sign").agg(F.sum("n").alias("n")).withColumn("rank", rank)
    rows = top.where(F.col("rank") <= WORDS_EACH).collect()
    langs = sorted({r["lang"] for r in rows})
    words, letters = ({lang: {} for lang in langs} for _ in range(2))
    for r in rows:
        (words if r["is_word"] else letters)[r["lang"]][r["sign"]] = r["n"]
    return TextModel(langs, _log_chances(words), _log_chances(letters))


def _softmax(log_odds: Column) -> Column:
    """Probabilities that add up to one."""
    shifted = bind(log_odds, lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))
    return bind(shifted, lambda x: F.transform(x, lambda v: v / F.aggregate(x, F.lit(0.0), lambda a, b: a + b)))


def _smoothed(counts: Column, parent: Column) -> Column:
    """Chances from counts that start from the level above."""
    return bind(
        counts,
        lambda x: F.zip_with(
            x, parent, lambda n, p: (n + STRENGTH * p) / (F.aggregate(x, F.lit(0.0), lambda a, b: a + b) + STRENGTH)
        ),
    )


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Per page ``page_id``, ``url``, ``declared``, ``lang`` and its ``probability``.

    Pages without text are judged by their declaration and host; NULL addresses share one host. ``lang`` and
    ``probability`` are NULL where nothing speaks for any language: a page without text, declaration and other pages of
    its host, or a text in none of the learned languages that declares no other; also if no text has a known language.
    Every row gives a row; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    texts = fit_texts(docs)
    langs, blocks = texts.languages, fit_blocks(labelled_pages())
    if not langs:
        return pages.select("page_id", "url", *(F.lit(None).cast(t).alias(c) for c, t in (("declared", "string"), ("lang", "string"), ("probability", "double"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [texts.likelihood(main_text(read_page(s), blocks)) for s in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(scores, pa.list_(pa.float64()))], names=["page_id", "url", "declared", "score"]
            )

    declared = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", declared.alias("declared"), "html")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    nothing = F.array(*[F.lit(0.0)] * (len(langs) + 1))
    place = F.array_position(F.array(*map(F.lit, langs)), F.col("declared"))
    found = cut_lineage(
        rows.mapInArrow(read, "page_id long, url string, declared string, score array<double>")
        .withColumn("host", host)
        .withColumn("read", F.size("score") > 0)
        .withColumn("guess", F.when(F.col("read"), _softmax(F.col("score"))).otherwise(nothing))
        # No declaration is kind 0, and any language that was not learned is the last kind.
        .withColumn("kind", F.when(F.col("declared").isNull(), 0).when(place > 0, place).otherwise(len(langs) + 1).cast("int"))
    )
    size = range(len(langs) + 1)
    sums = [F.sum(F.col("guess")[i]).alias(f"s{i}") for i in size]
    counts = F.array(*(F.coalesce(f"s{i}", F.lit(0.0)) for i in size))

    said = {r["kind"]: r for r in found.groupBy("kind").agg(*sums).collect()}
    total = [sum(r[f"s{i}"] for r in said.values()) for i in size]
    whole = F.array(*(F.lit((t + 1.0) / (sum(total) + len(total))) for t in total))
    # Chance of each kind of declaration given the true language; a match is expected before any page is seen.

    def expected(kind: int, i: int) -> float:
        return 0.7 if kind == i + 1 else 0.3 / len(total)

    trust = F.array(
        *(
            F.array(
                *(
                    F.lit(math.log(((said[k][f"s{i}"] if k in said else 0.0) + STRENGTH * expected(k, i)) / (total[i] + STRENGTH)))
                    for i in size
                )
            )
            for k in range(len(langs) + 2)
        )
    )
    by_host = found.groupBy("host").agg(*sums).select("host", F.regexp_extract("host", r"([^.]*)$", 1).alias("suffix"), counts.alias("n"))
    by_suffix = by_host.groupBy("suffix").agg(*(F.sum(F.col("n")[i]).alias(f"s{i}") for i in size)).select(
        "suffix", counts.alias("near")
    )
    # Stored, so that Spark can split the rows of a host with very many pages.
    joined = found.join(cut_lineage(by_host.join(by_suffix, "suffix").select("host", "n", "near")), "host")
    others = {name: F.zip_with(name, "guess", lambda n, own: F.greatest(n - own, F.lit(0.0))) for name in ("n", "near")}
    evidence = F.zip_with(
        F.zip_with(F.when(F.col("read"), F.col("score")).otherwise(nothing), "prior", lambda s, p: s + F.log(p)),
        F.get(trust, F.col("kind")),
        lambda a, b: a + b,
    )
    judged = (
        joined.withColumns(others)
        .withColumn("prior", _smoothed(F.col("n"), _smoothed(F.col("near"), whole)))
        .withColumn("chance", _softmax(evidence))
        .withColumn("best", F.array_position("chance", F.array_max("chance")).cast("int"))
    )
    told = F.col("read") | (F.col("kind") > 0) | (F.aggregate("n", F.lit(0.0), lambda a, b: a + b) > 0.5)
    names = F.array(*map(F.lit, langs), F.when(F.col("kind") > len(langs), F.col("declared")))
    named = judged.withColumn("lang", F.when(told, F.get(names, F.col("best") - 1)))
    return named.select(
        "page_id", "url", "declared", "lang", F.when(F.col("lang").isNotNull(), F.array_max("chance")).alias("probability")
    )
