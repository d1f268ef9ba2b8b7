"""Recognise licence texts by a digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, titles, copyright
lines and spelling.  All of that is normalised away, and what remains is hashed.  A whole
text, or a line of it, is a known licence exactly if its digest is known: one hash
join, with no comparison of texts.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.columns import named, stored

# Spellings that mean the same, in canonical text (lower case, single spaces).
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "acknowledgement": "acknowledgment",
    "analogue": "analog", "authorise": "authorize", "authorised": "authorized", "favour": "favor",
    "fulfil": "fulfill", "judgement": "judgment", "merchantibility": "merchantability", "noninfringement": "non infringement",
    "organisation": "organization", "programme": "program", "recognise": "recognize", "whilst": "while",
    "per cent": "percent", "copyright owner": "copyright holder", "copyright owners": "copyright holders", "https": "http",
}

# Lines, in canonical text, that some copies of a licence have and others lack.
TITLES = (
    r"(?m)^ ?(?:all rights reserved|end of terms and conditions|http www apache org licenses(?: license 2 0)?"
    r"|(?:the )?unlicense|creative commons legal code|(?:creative commons )?cc0 1 0 universal"
    r"|version \d(?: \d)?(?: (?:\d\d? )?(?:january|february|june) \d{4})?"
    r"|(?:the )?(?:mit|expat|x11|isc|zlib(?: libpng)?|apache|mozilla public|gnu (?:lesser |library )?general public"
    r"|(?:simplified |new |modified |revised )?bsd(?: \d clause)?(?: simplified| new or revised| new| revised)?|\d clause bsd)"
    r" license(?: mit| expat| isc| zlib)?(?:(?: version)? \d(?: \d)?(?: (?:\d\d? )?(?:january|february|june) \d{4})?)?) ?$")


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form, joined by line feeds; null stays null.

    Copyright lines and titles of licences are dropped, every run of other signs than
    letters and digits becomes a space, and equivalent spellings become one.
    """
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\b|\(c\)|©)(?=.*(?:\d|\(c\)|©|<|\[)).*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    likely = "|".join(SPELLINGS)
    spelled = reduce(lambda t, pair: F.regexp_replace(t, rf"\b{pair[0]}\b", pair[1]), SPELLINGS.items(), text)
    return F.regexp_replace(F.when(text.rlike(rf"\b(?:{likely})\b"), spelled).otherwise(text), TITLES, "")


def digest(canonical: Column) -> Column:
    """Digest of canonical text, line breaks counting as spaces; null for a text without words."""
    flat = F.trim(F.regexp_replace(canonical, r"\s+", " "))
    return F.when(flat != "", F.sha2(flat, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licence texts and notices that come with this package.

    A text with an appendix on how to apply it is also there without.
    """
    folder = files("quayside.llm") / "licenses"
    rows = [(f.name.removesuffix(".txt"), f.read_text()) for f in sorted(folder.iterdir(), key=lambda f: f.name)
            if f.name.endswith(".txt") and f.name != "notices.txt"]
    rows += [(name, text[:end]) for name, text in rows if (end := text.find("END OF TERMS AND CONDITIONS")) > 0]
    notices = (line.split("\t") for line in (folder / "notices.txt").read_text().splitlines() if line)
    return spark.createDataFrame(rows + [(a, b) for a, b in notices], "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Per document: the digest of its whole text, the licence that text is, and the licences its lines name.

    ``known`` has licence and text; by default the texts of this package.  digest
    and licence are null where there is none, and notices is empty.  A null text has
    no digest.  One row comes out for each row that goes in.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    digests = known.select("licence", digest(canonical_lines(F.col("text"))).alias("digest")).where("digest is not null")
    digests = stored(digests.groupBy("digest").agg(F.min("licence").alias("licence")), "licence_digests")
    text = docs.select(named(id_column).alias("doc_id"), canonical_lines(named(text_column)).alias("text"))
    rows = stored(text.select(F.monotonically_increasing_id().alias("row"), "doc_id", digest(F.col("text")).alias("digest"),
                              F.array_distinct(F.transform(F.split("text", "\n"), digest)).alias("lines")), "licence_texts")
    notices = (rows.select("row", F.explode("lines").alias("digest")).join(digests, "digest")
               .groupBy("row").agg(F.sort_array(F.collect_set("licence")).alias("notices")))
    none = F.array().cast("array<string>")
    return rows.join(digests, "digest", "left").join(notices, "row", "left").select(
        "doc_id", "digest", "licence", F.coalesce("notices", none).alias("notices"))
