import re

from adrecon.llm import licenses

MIT_TEXT = licenses.TEMPLATES[10][1]


def pairs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return list(zip(words, words[1:]))


def best_dice(text):
    """Every run of words against every template, one by one."""
    matches, document = [], pairs(text)
    for name, template in licenses.TEMPLATES:
        wanted = set(pairs(template))
        if len(wanted & set(document)) < len(wanted) / 2:
            continue
        for first in range(len(document)):
            run = set()
            for last in range(first, min(len(document), first + 2 * len(wanted))):
                run.add(document[last])
                shared, both = len(run & wanted), len(run) + len(wanted)
                if 2 * shared / both >= licenses.MIN_DICE:
                    gain = 2 * shared - licenses.MIN_DICE * (last - first + 1 + len(wanted))
                    matches.append((name, first, last, 2 * shared / both, gain))
    found = {}
    for name, first, last, dice, gain in sorted(matches, key=lambda match: -match[3]):
        if name not in found:
            lost = set()
            for other, begin, end, _, more in matches:
                if other != name and more > gain + 1e-9:
                    lost.update(range(max(first, begin), min(last, end) + 1))
            if 2 * len(lost) <= last - first + 1:
                found[name] = dice
    return found


def test_matches_comparison_with_every_template(spark):
    texts = [
        None,
        "",
        "word",
        "Some text.\nReleased under the MIT License.\nMore text.",
        "LICENSED under the Apache License -- version 2.0",
        "Licensed under CC BY-NC 4.0.\r\nLicensed under CC BY 4.0.",
        MIT_TEXT,
        "Title\n\n" + MIT_TEXT.replace(" and ", "\nand ") + "\n\nCopyright someone",
        "This work is licensed under the GNU General Public License, version 3.\n" * 3,
        "the license is under the table " * 2000,
        "This work is licensed under the GNU General Public License, version 3.\n"
        "This work is now licensed under the GNU General Public License, version 2.",
        "We sell apples. Released under the\nMIT License. We also sell pears.",
        "Permitted: " + licenses.BSD_CONDITIONS.replace("binary", "compiled") + licenses.BSD_DISCLAIMER,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    got = {}
    for row in licenses.find_licenses(docs).collect():
        got.setdefault(row["doc_id"], {})[row["license"]] = round(row["dice"], 9)
    want = {i: {k: round(v, 9) for k, v in best_dice(t).items()} for i, t in enumerate(texts) if t and best_dice(t)}
    assert got == want
    assert {3, 4, 5, 6, 7, 8, 10, 11, 12} <= set(got)
    assert set(got[10]) == {"GPL-3.0", "GPL-2.0"}
    assert licenses.find_licenses(docs.where("false")).count() == 0


def test_notice_of_one_version_gives_no_other_version(spark):
    notice = "This work is licensed under the GNU General Public License, version {0}."
    docs = spark.createDataFrame([(2, notice.format(2)), (3, "Title\n" + notice.format(3))], "doc_id long, text string")
    got = {(row["doc_id"], row["license"]) for row in licenses.find_licenses(docs).collect()}
    assert got == {(2, "GPL-2.0"), (3, "GPL-3.0")}


def licenses_of(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return {row["license"]: row["passage"] for row in licenses.find_licenses(docs).collect()}


def test_license_in_paragraphs_amid_other_text(spark):
    other = "Some words about the weather and the harvest of this year. " * 40
    published = MIT_TEXT.replace(" The above", "\n\nThe above").replace(" THE SOFTWARE IS", "\n\nTHE SOFTWARE IS")
    assert published.count("\n\n") == 2
    assert licenses_of(spark, other + "\n\n" + published + "\n\n" + other) == {"MIT": published}


def test_notice_that_shares_its_line(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    assert licenses_of(spark, "Copyright 2020 the authors of this page. " + notice + " All " + "other words " * 30) == {
        "Apache-2.0": notice
    }


def test_common_licenses_are_told_apart(spark):
    rows = [(name, template) for name, template in licenses.TEMPLATES]
    docs = spark.createDataFrame([(i, "Read this. " + text + " Thanks.") for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {(row["doc_id"], row["license"]) for row in licenses.find_licenses(docs).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(rows)}
    assert {"BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "LGPL-2.1-or-later", "AGPL-3.0-or-later"} <= {name for name, _ in rows}


def test_notice_at_the_seams_of_a_long_document(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = ["word " * (licenses.PART_WORDS - n) + notice + " word" * 3000 for n in range(-1, 15)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((row["doc_id"], row["license"], row["passage"]) for row in licenses.find_licenses(docs).collect())
    assert got == [(i, "GPL-3.0", notice) for i in range(len(texts))]
