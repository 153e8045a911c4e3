"""Licence detection by canonical digests.

DataFrame functions only.  Case, punctuation, copyright lines, item numbers and
equivalent spellings are normalised away; the digest of the whole normalised text is then
looked up among those of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.license_texts import LICENSE_TEXTS
from kestrel.sources.files import read_table

#: Lines that name a holder or reserve rights; they differ between copies of one licence.  Sentences about copyright stay.
COPYRIGHT_LINE = (r"(?im)^[ \t#*/;.-]*+(copyright\b(?=[ \t:]*+(\(c\)|©|[0-9<\[{]|by\b|(?-i:[A-Z])))"
                  r"(?![ \t]++(notice|holder|owner|licen[cs]e|law|disclaimer|interest)s?\b)"
                  r"|\(c\)(?![ \t]++you must\b)|©|all rights reserved)[^\n]*")
#: Numbers and letters of list items; some copies have other bullets.
ITEM_NUMBER = r"(?m)^[ \t#*/;>-]*+\(?([0-9]{1,2}(\.[0-9]{1,2})*+|[A-Za-z]|[ivx]{2,4})[.)]++(?=[ \t])"
#: White space and punctuation, Latin, general and CJK, but no line feed.
PUNCTUATION = r"[\x00-\x09\x0B-/:-`{-\u00A9\u00AB-\u00B4\u00B6-\u00B9\u00BB-\u00BF\u2000-\u206F\u3000-\u303F]+"
#: Spellings of one word, and the one that stands for all.
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
             "noninfringement": "non infringement", "merchantibility": "merchantability", "organisation": "organization",
             "per cent": "percent", "https": "http"}


def without_copyright(text: Column) -> Column:
    """The text without its copyright lines; line breaks stay."""
    return F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), COPYRIGHT_LINE, "")


def canonical_lines(text: Column) -> Column:
    """The text in lower case without copyright lines, item numbers and punctuation; line breaks stay."""
    return F.regexp_replace(F.lower(F.regexp_replace(without_copyright(text), ITEM_NUMBER, "")), PUNCTUATION, " ")


def canonical_digest(text: Column) -> Column:
    """A digest of canonical lines as one text, with one spelling for each word."""
    flat = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"\s+", " ")), F.lit(" "))
    for spelling, standard in SPELLINGS.items():
        flat = F.replace(flat, F.lit(f" {spelling} "), F.lit(f" {standard} "))
    return F.coalesce(F.md5(flat), F.lit(""))  # never null, so a join needs no null check that would compute it twice


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """(digest, license), one row per known text; a text of nothing but copyright lines or punctuation is none."""
    known = spark.createDataFrame(texts, "license string, text string")
    in_one_line = F.trim(F.regexp_replace(without_copyright(F.col("text")), r"\s+", " "))  # there, item numbers stay
    lines = known.union(known.select("license", in_one_line)).select("license", canonical_lines(F.col("text")).alias("lines"))
    return (lines.where(F.col("lines").rlike(r"\S"))
            .select(canonical_digest(F.col("lines")).alias("digest"), "license").dropDuplicates(["digest"]))


def scan_licenses(docs: DataFrame, texts: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """One row per known licence text: doc_id, line_no, license, digest.

    Both a document's entire text (line_no 0) and each entire line (numbered from
    1) are looked up; a document of one line is reported as a whole only.  Null
    and empty texts have no licence; repeated lines are reported each, and rows
    without an id like any other.  Other columns are ignored.
    """
    lines = docs.select("doc_id", F.split(canonical_lines(F.col("text")), "\n").alias("lines"))
    whole = F.array(F.array_join("lines", " "))
    units = lines.select("doc_id", F.posexplode(F.when(F.size("lines") > 1, F.concat(whole, F.col("lines"))).otherwise(whole))
                         .alias("line_no", "unit"))
    found = units.where(F.trim("unit") != "").select("doc_id", "line_no", canonical_digest(F.col("unit")).alias("digest"))
    known = known_licenses(docs.sparkSession, texts)
    return found.join(F.broadcast(known), "digest").select("doc_id", "line_no", "license", "digest")  # one row per known text


def run_scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known licence text in the documents table."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
