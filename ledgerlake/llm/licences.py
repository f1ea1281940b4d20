"""Licence scans by canonical digest.

A text's canonical form has no case, punctuation or copyright statements, and one
spelling for words that are written in two ways. Statements are taken out by line
and, for texts whose lines have been broken anew, by paragraph. Documents whose entire text is
a known licence are found by joining the digests of canonical forms; lines and
file headers that only refer to a licence are matched against the canonical forms
of the known notices. All of it is column expressions.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in licence texts: the second replaces the first.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "acknowledgement": "acknowledgment",
    "organisation": "organization",
    "favour": "favor",
    "fulfil": "fulfill",
    "judgement": "judgment",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "https": "http",
}

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

# Short licence texts by SPDX identifier.
LICENCES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""
    + _WARRANTY,
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
    + _ISC_WARRANTY,
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.
""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.
"""
    + _ISC_WARRANTY,
}

# Titles that often stand above these texts.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License"],
}

TEXTS_DIR = Path(__file__).resolve().parent / "licence_texts"  # further entire texts: <SPDX identifier>.txt or <SPDX identifier>_<variant>.txt
LAST_TERMS = "END OF TERMS AND CONDITIONS"  # what follows says how to apply a licence and is often left out

# Notices of several lines, as they stand at the top of files.
HEADERS = {
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
""": "Apache-2.0",
}

# Single lines that place a document under a licence.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "SPDX-License-Identifier: MIT": "MIT",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0-only",
}


# A copyright statement names a year or holds its place; "copyright license" and list items "(c)" are no statements.
STATEMENT = r"[\W_]*(copyright( \(c\)| ©)?|\(c\)|©) *[\[<{(]?(yyyy|year|\d{4})"
RESERVED = r"[\W_]*all rights reserved\W*"


def with_one_spelling(words: Column) -> Column:
    """Words parted by single spaces, with one spelling for those that are written in two ways."""
    padded = F.concat(F.lit(" "), words, F.lit(" "))
    return reduce(lambda x, pair: F.replace(x, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), EQUIVALENT.items(), padded)


def _words(plain: Column) -> Column:
    return F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")


def lower_text(text: Column) -> Column:
    """Text in lower case; null counts as empty."""
    return F.lower(F.coalesce(text, F.lit("")))


def may_state_copyright(plain: Column) -> Column:
    return reduce(Column.__or__, [F.contains(plain, F.lit(x)) for x in ("copyright", "(c)", "©", "all rights reserved")])


def canonical_lines(text: Column) -> Column:
    """The canonical form with its line breaks; lines that begin with a copyright statement are left empty."""
    plain = lower_text(text)
    without = F.regexp_replace(plain, f"(?m)^({STATEMENT}.*|{RESERVED})$", "")
    return with_one_spelling(_words(F.when(may_state_copyright(plain), without).otherwise(plain)))


def canonical_paragraphs(text: Column) -> Column:
    """The canonical form without paragraphs that begin with a copyright statement, so that it doesn't matter where lines end."""
    plain = lower_text(text)
    kept = F.filter(F.split(plain, r"\n[ \t\r]*\n"), lambda x: ~F.rlike(x, F.lit(f"^({STATEMENT}|{RESERVED}$)")))
    return _words(F.when(may_state_copyright(plain), F.array_join(kept, "\n")).otherwise(plain))


def one_line(lines: Column) -> Column:
    """A canonical form as one run of words."""
    return F.trim(with_one_spelling(F.trim(F.regexp_replace(lines, r"\s+", " "))))


def canonical_digest(lines: Column) -> Column:
    """The SHA-256 of a canonical form as one run of words."""
    return F.sha2(one_line(lines), 256)


def licence_texts() -> list[tuple[str, str]]:
    """Every known licence text with its identifier, also under its titles and without what follows its last terms."""
    whole = [(text, name) for name, text in LICENCES.items()]
    whole += [(path.read_text(encoding="utf-8"), path.stem.split("_")[0]) for path in sorted(TEXTS_DIR.glob("*.txt"))]
    titled = [(f"{title}\n{text}", name) for text, name in whole for title in TITLES.get(name, [])]
    terms = [(text[: text.index(LAST_TERMS)] + end, name) for text, name in whole if LAST_TERMS in text for end in ("", LAST_TERMS)]
    return whole + titled + terms


def known_licences(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """Columns digest and licence, for ``texts`` by name or the licences and notices above."""
    rows = [(text, name) for name, text in texts.items()] if texts is not None else licence_texts() + [*HEADERS.items(), *NOTICES.items()]
    table = spark.createDataFrame(rows, "text string, licence string")
    forms = F.array(*(canonical_digest(form(F.col("text"))) for form in (canonical_lines, canonical_paragraphs)))
    return table.select("licence", F.explode(forms).alias("digest")).groupBy("digest").agg(F.min("licence").alias("licence"))


def notice_map(spark: SparkSession) -> Column:
    """A map literal from each notice's canonical form to its licence."""
    notices = spark.createDataFrame([*NOTICES.items()], "text string, licence string")
    rows = notices.select(F.trim(canonical_lines(F.col("text"))), "licence").distinct().collect()  # one for each notice above
    return F.create_map(*(F.lit(value) for row in rows for value in row))


def header_licences(spark: SparkSession, lines: Column) -> Column:
    """The licences of the headers that a canonical form holds, however their lines are broken; null for each that it doesn't hold."""
    headers = spark.createDataFrame([*HEADERS.items()], "text string, licence string")
    rows = headers.select(one_line(canonical_lines(F.col("text"))), "licence").collect()  # one for each header above
    return F.array(*(F.when(F.contains(one_line(lines), F.lit(text)), F.lit(name)) for text, name in rows))


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The licence that each document's entire text is, and those that its lines and file headers refer to.

    ``known`` has a licence for each digest. A null text counts as empty and is no
    licence; repeated rows have a row each; an empty table gives no rows. Columns:
    doc_id, digest, licence (null if the text is none) and notices (sorted, without
    repeats, empty if there are none).
    """
    known = known_licences(docs.sparkSession) if known is None else known
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"), canonical_digest(canonical_paragraphs(F.col("text"))).alias("wrapped"))
    named = F.transform(F.split("lines", "\n"), lambda line: F.try_element_at(notice_map(docs.sparkSession), F.trim(line)))
    notices = F.array_sort(F.array_distinct(F.array_compact(F.concat(named, header_licences(docs.sparkSession, F.col("lines"))))))
    scanned = lines.select("doc_id", canonical_digest(F.col("lines")).alias("digest"), "wrapped", notices.alias("notices"))
    by_lines = scanned.join(known, "digest", "left")
    found = by_lines.join(known.toDF("wrapped", "of_wrapped"), "wrapped", "left")
    return found.select("doc_id", "digest", F.coalesce("licence", "of_wrapped").alias("licence"), "notices")
