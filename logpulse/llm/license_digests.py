"""Licence texts recognised by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and the
copyright holder. All of that is normalised away before hashing, so a copy is
found by one equality join and a text that merely talks about licences is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.tables import fresh_name

# Equivalent spellings (British or older forms to the form used in the digests).
SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "http://": "https://",
}

# A line that names the holder. One that only begins with the word belongs to the text: where lines break differs.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n(©]*(?:(?:portions )?(?:copyright\b|\(c\)|©)(?=[^\n]*(?:[0-9]{4}|yyyy|year[>\]]))|copyright (?:\(c\)|©)"
    r"|copyright (?:the|by)\b(?=[^\n]*(?:authors|developers|contributors|project))|all rights reserved)[^\n]*$"
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ZERO_BSD = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."

# Licence identifier and text: whole licences and the notices that stand for one.
KNOWN_TEXTS = (
    *(("MIT", title + _MIT) for title in ("", "MIT License", "The MIT License", "The MIT License (MIT)")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    *(("ISC", title + _ISC + _ISC_WARRANTY) for title in ("", "ISC License", "The ISC License", "ISC License (ISC)")),
    ("0BSD", _ZERO_BSD + _ISC_WARRANTY),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

# Digests of longer licences, as published. Some are in use with and without their title, appendix or last section.
KNOWN_DIGESTS = (
    ("Apache-2.0", "ef9aa6097e8b8724e8bedf9a9a264cbc3142b55ef97f3c3f079b7aa1aeac425c"),
    ("Apache-2.0", "ed44d69699f98d45c0c3e52ef4574fb05d6045eb6e2cd0e5e3810f6177e87f84"),
    ("Apache-2.0", "c40235f98e8998f2e4f5fc5131b16fb3c6c5f8ce252d3e6e08daf233725c2073"),
    ("Apache-2.0", "65bfb6f56a10dc6dd6135cf4adeee0f5bc238b3d404067ac48dbf48c0ced3b32"),
    ("BSD-2-Clause", "986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74"),
    ("BSD-2-Clause", "a56fee4b2f66331ed54da4950ef9c9391453fd1490b4d8ea202bc29683bcbd30"),
    ("BSD-2-Clause", "032f33a9fad178d38ba062bc5f6e47fde5eb48f13d4c8895fe1360e806c83a69"),
    ("BSD-2-Clause", "7be8178e4e9d0dea6ff4b04bd52bd086d7ea8386a5a6e09760df916bae5d42d2"),
    ("BSD-3-Clause", "9b83d3dee0616d07b82a272dd9bf5134a9f402b750f5ee6188458073b0a32ff2"),
    ("BSD-3-Clause", "cc65957a28f15bbcef5b0c23770aae3bd8462cb25904250f77a812ab3b2efe15"),
    ("BSD-3-Clause", "f94931e221f919e6cec5ca99e0ea7da1912b2c7d805cdaee8baf508c248bc1af"),
    ("BSD-3-Clause", "53075742228962c7ea381b8242c64602fa32e7b8f52facb6d13ee4f9c596ddfa"),
    ("BSL-1.0", "5fcf89bde8c0c2deb999f4cc626e1aebf90e80fdc5cd334dae008152ef4a1ded"),
    ("CC0-1.0", "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f"),
    ("GPL-2.0", "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821"),
    ("GPL-3.0", "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68"),
    ("GPL-3.0", "45d55e6a1f1db973422ccbae8d15b1ad6389e7c384bfc422b46f5e230b86ecaf"),
    ("LGPL-2.1", "45ab1a2a290e74e8c905ed1fbb6a81f1d48fe964330aa7855ba1aa1f88306f09"),
    ("LGPL-2.1", "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891"),
    ("LGPL-3.0", "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("MPL-1.1", "26ba73e836ecb04fe87d5eca80ca27cff1afa2d7683455be1517bd23b8d27986"),
    ("MPL-2.0", "9eab7902f21bef0326dee4ed0cae1402c781cbf1f8e3dbeed6fbe176d641bb13"),
    ("Unlicense", "8d3909f4543649cfba0b0b1fc765c67acf3736106a78237ea2972f83eaa7dd3e"),
    ("Zlib", "1b8c5cd52eceb19ab0bc3cb40be110b1c0e7fa2671a3fe5866e59dd1502e69c7"),
    ("Zlib", "99618428d879198d4ae824db7ad07a9d0f9214f15429de52839cbe667713f21a"),
)


def canonical_lines(text: Column) -> Column:
    """``text`` in lower case, without copyright lines and punctuation, in one spelling; line breaks stay."""
    text = F.lower(text)
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    text = F.regexp_replace(text, COPYRIGHT_LINE, "")
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def digest(canonical: Column) -> Column:
    """SHA-256 of a canonical text, read as one line."""
    return F.sha2(F.trim(F.regexp_replace(canonical, r"\s+", " ")), 256)


def known_digests(spark: SparkSession, texts=KNOWN_TEXTS, digests=KNOWN_DIGESTS) -> DataFrame:
    """The digests of known licence texts, and known digests: ``license``, ``digest``."""
    known = spark.createDataFrame(list(texts), "license string, text string")
    found = known.select("license", digest(canonical_lines(F.col("text"))).alias("digest"))
    return found.union(spark.createDataFrame(list(digests), "license string, digest string")).distinct() if digests else found.distinct()


def find_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text", texts=KNOWN_TEXTS, digests=KNOWN_DIGESTS) -> DataFrame:
    """One row for each licence text found: ``id``, ``license``, ``line``, ``digest``.

    The whole text is looked up (``line`` null) and, in a longer one, each line
    (``line`` counts from 1), so a notice above an article is found as well.
    Null, empty and blank texts have no licence. Repeated rows give repeated
    results; an empty table gives an empty one.

    The known digests are broadcast: their number is that of the ``texts``
    and ``digests`` passed in, whatever the size of ``docs``.
    """
    c, p = fresh_name(docs, "canonical"), fresh_name(docs, "part")
    lines = F.transform(
        F.split(F.col(c), "\n"), lambda x, i: F.struct((i + 1).cast("int").alias("line"), F.sha2(F.trim(x), 256).alias("digest"))
    )
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), digest(F.col(c)).alias("digest")))
    parts = F.when(F.instr(F.trim(F.col(c)), "\n") > 0, F.concat(whole, lines)).otherwise(whole)
    found = docs.select(F.col(id), canonical_lines(F.col(text)).alias(c)).select(F.col(id), F.explode(parts).alias(p))
    known = known_digests(docs.sparkSession, texts, digests).select("license", F.col("digest").alias("known"))
    return found.join(F.broadcast(known), F.col(p)["digest"] == F.col("known")).select(
        F.col(id), "license", F.col(p)["line"].alias("line"), F.col(p)["digest"].alias("digest")
    )
