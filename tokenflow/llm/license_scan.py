"""Licences by digest of their canonical text.

Copies of a licence differ in case, line breaks, punctuation, copyright lines
and spelling.  All of these are normalised, and the digest of what is left is
joined to the digests of known licences.  A document is looked up as a whole,
and so is each of its lines, since a notice such as "Released under the MIT
License." fills a line of its own.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenflow.llm.license_texts import LICENSE_HEADINGS, LICENSE_NAMES, LICENSE_TEXTS, NOTICE_OPENINGS, long_license_texts
from tokenflow.llm.tables import saved

# Spellings that make no difference to a licence, and the one used here.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized",
    "fulfil ": "fulfill ", "https://": "http://", "judgement": "judgment", "licence": "license",
    "non-commercial": "noncommercial", "non-infringement": "noninfringement", "organisation": "organization",
    "per cent": "percent", "sub-license": "sublicense", "whilst": "while", "wilful": "willful",
}
# What follows "copyright" in the wording of licences, also after a line break, and not in a statement of who holds it.
COPYRIGHT_WORDING = (
    r"also|and|are|disclaimers?|doctrines|holders?|if|in|including|infringements?|interest|is|laws?|licen[cs]e[ds]?|like|line|more|notices?|on|or|"
    r"owners?|ownership|patents?|permissions?|protection|resulting|statements?|the\W+(?:library|software)\W+and|then|those|treaty"
)
COPYRIGHT_LINE = (
    rf"(?im)^(?:\W*copyright\b(?!\W+(?:{COPYRIGHT_WORDING})\b)"
    r"|.{0,60}?(?:copyright|\(c\)|©)[^\w\n]*(?:\(c\)[^\w\n]*)?\d{4}\b"
    r"|\W*\(c\).{0,80}?\b\d{4}\W*$|\W*©|\W*all rights reserved\W*$).*$"
)


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case and with one spelling of equivalent
    words; words are separated by one space, and copyright lines are empty."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    for variant, usual in EQUIVALENT_WORDS.items():
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    plain = F.regexp_replace(plain, r"copyright(\W+)owner", "copyright$1holder")  # also across a line break
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")))


def joined(lines: Column) -> Column:
    """The canonical text, whatever its line breaks were."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id``, ``digest`` and ``size`` (characters of the canonical
    text) of the known licence texts and notices."""
    rows = [*LICENSE_TEXTS.items(), *long_license_texts()]
    rows += [(key, f"{article}{heading}{short}\n{LICENSE_TEXTS[key]}") for key, headings in LICENSE_HEADINGS.items() for heading in headings
             for article in ("", "The ") for short in ("", f" ({key})")]
    rows += [(key, opening + name) for key, names in LICENSE_NAMES.items() for name in names for opening in NOTICE_OPENINGS]
    texts = spark.createDataFrame(rows, "license_id string, text string").select("license_id", joined(canonical_lines(F.col("text"))).alias("text"))
    return (texts.groupBy(F.sha2("text", 256).alias("digest"))
            .agg(F.min("license_id").alias("license_id"), F.first(F.length("text")).alias("size")))


def scan_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Find documents that are a licence, and licence notices in documents.

    ``licenses`` is a register like ``known_licenses``.  Returns one row per
    input row: ``doc_id``, ``digest`` of the canonical text, ``license_id`` if
    the whole text is a known licence, and ``notices``, the sorted distinct
    licences that a line of the text names (empty if none).

    A null text is an empty one and matches nothing.  Ids may be null or
    repeat; other columns are ignored.
    """
    # Only a line as long as some known text can be one.  The register is short.
    sizes = [row.size for row in licenses.select("size").distinct().collect()]
    lines = documents.select(F.col("doc_id").cast("long").alias("doc_id"), canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    digests = saved(lines.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2(joined(F.col("lines")), 256).alias("digest"),
        F.transform(F.filter("lines", lambda line: F.length(line).isin(sizes)), lambda line: F.sha2(line, 256)).alias("lines"),
    ), "license-digests")
    known = licenses.select("digest", "license_id")
    notices = (digests.select("row", F.explode("lines").alias("digest")).join(known, "digest")
               .groupBy("row").agg(F.array_sort(F.collect_set("license_id")).alias("notices")))
    return (digests.join(known, "digest", "left").join(notices, "row", "left")
            .select("doc_id", "digest", "license_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
