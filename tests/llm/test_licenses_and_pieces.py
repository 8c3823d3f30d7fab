"""License scans on made-up notices; piece encoding against the library."""

import re
import textwrap

import pytest
from clinlake.llm.license_texts import LICENSES
from clinlake.llm.licenses import HINT, find_licenses


def test_licenses(spark):
    # Texts made up for the test around real license wordings.
    mit, apache = LICENSES["MIT"][0], LICENSES["Apache-2.0"][0]
    wrapped = "\n".join(mit[i : i + 70] for i in range(0, len(mit), 70)).replace("\n ", "\n")
    rows = [
        (1, "Some prose about rivers.\nReleased under the MIT License."),
        (2, f"Copyright 2020 A. Person\n{mit}\n\nint main() {{ return 0; }}"),
        (3, apache.replace("you may not use this file", "you may not use these files") + "\nMore."),
        (4, "The driver's license was renewed, with permission of the office."),
        (5, None),
        (6, ""),
        (7, "Licensed under CC BY-NC 4.0."),
        (8, "Licensed under CC BY 4.0."),
        (9, "This work is licensed under the GNU General Public License, version 3.\nprose follows here without end"),
        (9, "This work is licensed under the GNU General Public License, version 3.\nprose follows here without end"),
        (10, LICENSES["BSD-3-Clause"][0]),
        (11, LICENSES["BSD-2-Clause"][0]),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    got = find_licenses(df).collect()
    expected = [(1, "MIT"), (2, "MIT"), (3, "Apache-2.0"), (7, "CC-BY-NC-4.0"), (8, "CC-BY-4.0"), (9, "GPL-3.0"), (9, "GPL-3.0"), (10, "BSD-3-Clause"), (11, "BSD-2-Clause")]
    assert sorted((r.doc_id, r.license) for r in got) == expected
    changed = next(r for r in got if r.doc_id == 3)
    assert (changed.missing, changed.added) == (["this", "file"], ["these", "files"])
    assert all(r.size_saved > 0.3 for r in got)
    assert wrapped and find_licenses(df.limit(0)).count() == 0


def test_licenses_in_their_published_layout(spark):
    # Notices made up for the test around real license wordings.
    def laid_out(text, *breaks, mark=""):
        for b in breaks:
            text = text.replace(f" {b}", f"\n\n{b}")
        return "\n".join(mark + line for part in text.split("\n") for line in textwrap.wrap(part, 70) or [""])

    mit = laid_out(LICENSES["MIT"][0], "The above copyright", "THE SOFTWARE IS")
    bsd = laid_out(LICENSES["BSD-3-Clause"][0], "1. ", "2. ", "3. ", mark="# ")
    gpl = laid_out(LICENSES["GPL-3.0"][0], "This program is distributed", mark=" * ")
    rows = [(1, mit), (2, bsd), (3, gpl), (4, gpl.split("\n * \n")[0]), (5, gpl.replace("version 3", "version 2")), (6, f"{mit}\n\nCopyright A. Person\n\n{mit}")]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, "MIT"), (2, "BSD-3-Clause"), (3, "GPL-3.0"), (4, "GPL-3.0"), (5, "GPL-2.0"), (6, "MIT"), (6, "MIT")]
    assert sorted((r.doc_id, r.license) for r in got) == expected
    assert [(r.first_line, r.last_line) for r in got if r.doc_id == 1] == [(0, mit.count("\n"))]


def test_many_and_short_notices(spark):
    # Notices made up for the test.
    names = ["MIT", "ISC", "BSD-3-Clause", "BSD-2-Clause", "Apache-2.0", "MPL-2.0", "GPL-2.0", "CC-BY-4.0"]
    rows = [
        (1, "\n".join(f"part{i}: {next(t for t in LICENSES[n] if 'icensed under' in t)}" for i, n in enumerate(names))),
        (2, "Distributed under the MIT License."),
        (3, "// SPDX-License-Identifier: MIT"),
        (4, "# SPDX-License-Identifier: GPL-3.0-or-later"),
    ]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.license for r in sorted(got, key=lambda r: r.first_line) if r.doc_id == 1] == names
    assert sorted((r.doc_id, r.license) for r in got if r.doc_id > 1) == [(2, "MIT"), (3, "MIT"), (4, "GPL-3.0")]


def test_licenses_of_nearly_the_same_wording(spark):
    # Notices made up for the test: headers that differ from another license's in one or two words.
    rows = [(name, LICENSES[name][n]) for name in ("GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "LGPL-2.0", "AGPL-3.0") for n in (0, 1)]
    rows += [(name, text.replace("This program", "This library").replace("free software:", "free software;")) for name, text in rows]
    rows += [("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")]
    df = spark.createDataFrame(rows + [("none", rows[0][1].replace("GNU General", "GNU Lesser General").replace("version 3", "version 7"))], "doc_id string, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(df).collect()) == sorted((name, name) for name, _ in rows)


def test_every_template_is_found_as_its_license(spark):
    rows = [(f"{name} {n}", f"Some prose.\n{text}\nint x;") for name, texts in LICENSES.items() for n, text in enumerate(texts)]
    texts = dict(rows)
    got = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, text in rows if re.search(HINT, text))
    assert not [(r.license, texts[r.doc_id]) for r in got if r.license != r.doc_id.split()[0]]


def test_license_expressions(spark):
    # Made-up file heads.
    texts = {"// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"], 'license = "(GPL-2.0-only AND Apache-2.0) OR ISC"': ["Apache-2.0", "GPL-2.0", "ISC"]}
    got = find_licenses(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")).collect()
    assert {t: sorted(r.license for r in got if r.doc_id == t) for t in texts} == texts


def test_licenses_in_very_long_texts(spark):
    # Made-up texts of about a million characters: notices without end, one word, one line, and a license across windows.
    mit, other = LICENSES["MIT"][0], "Licensed under the ISC License."
    rows = [(1, f"{other}\n" * 30_000), (2, "license" * 150_000), (3, "license " * 130_000), (4, "the software license " * 50_000 + mit), (5, "\n".join([mit] * 900))]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).groupBy("doc_id", "license").count().collect()
    assert sorted(tuple(r) for r in got) == [(1, "ISC", 30_000), (4, "MIT", 1), (5, "MIT", 900)]
