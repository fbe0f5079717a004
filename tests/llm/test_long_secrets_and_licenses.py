"""Texts full of secrets, and whole licence texts as they are published."""

import re
import time
from pathlib import Path

import pytest

from logpulse.llm import license_digests, secret_scan

PUBLISHED = Path("/usr/share/common-licenses")  # where Debian systems keep licence texts

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above
  copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""


def licenses_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.license) for r in license_digests.find_licenses(docs).where("line is null").collect()}


def test_line_breaks_and_holders_do_not_hide_a_license(spark):
    mit = license_digests.KNOWN_TEXTS[0][1]
    words = lambda n: "\n".join(" ".join(mit.split()[k : k + n]) for k in range(0, len(mit.split()), n))
    texts = [BSD, "Copyright (c) 2001, Somebody\nAll rights reserved.\n\n" + BSD, BSD + " Or not.", *[f"The MIT License\n\nCopyright 2020 X\n\n{words(n)}" for n in (3, 7, 11, 12)]]
    assert licenses_of(spark, texts) == {(0, "BSD-2-Clause"), (1, "BSD-2-Clause"), *[(k, "MIT") for k in (3, 4, 5, 6)]}


@pytest.mark.skipif(not PUBLISHED.is_dir(), reason="needs published licence texts")
def test_published_texts_are_known(spark):
    files = {"Apache-2.0": "Apache-2.0", "MPL-2.0": "MPL-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0"}
    texts = [(PUBLISHED / f).read_text() for f in files]
    assert licenses_of(spark, texts) == set(enumerate(files.values()))


def test_a_text_full_of_secrets_is_masked_in_time(spark):
    # All secrets are made up. Every third one is too short to count; hex keys within a password overlap it.
    parts = [f"é {k} password=" + ("abc" if k % 3 == 0 else f"{k:08d}" if k % 3 == 1 else f"{k:032x}") + ";" for k in range(40_000)]
    text = "".join(parts)
    docs = spark.createDataFrame([(1, text), (2, "token: abcdef"), (3, "none"), (4, None), (5, "")], "doc_id long, text string")
    began = time.monotonic()
    found = secret_scan.find_secrets(docs)
    rows = {r.doc_id: r for r in found.select("doc_id", "secrets", secret_scan.redacted(found["text"], found["secrets"]).alias("clean")).collect()}
    assert time.monotonic() - began < 60
    assign = [(m.start(), m.end()) for m in re.finditer(r"password=([0-9a-z]+)", text) if len(m[1]) >= 6]
    assert [(s.start, s.end) for s in rows[1].secrets if s.kind == "assign"] == assign
    assert [(s.start, s.end) for s in rows[1].secrets if s.kind == "hex"] == [m.span() for m in re.finditer(r"[0-9a-f]{24,}", text)]
    assert rows[1].clean == re.sub(r"password=[0-9a-z]{6,}", "[secret]", text)
    assert [rows[k].clean for k in (2, 3, 4, 5)] == ["[secret]", "none", None, ""]
