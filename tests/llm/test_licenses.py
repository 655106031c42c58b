import re

from ledgerlake.llm.licenses import NOTICES, PHRASES, scan_licenses
from tests.llm.texts import documents, odd_documents


def base_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted((i, label) for label, phrase in PHRASES for p in [phrase.split()] for i in range(len(words)) if words[i:i + len(p)] == p)
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_places_of_phrases(spark):
    # Made-up licence lines, whole and broken.
    lines = ["Under the MIT License. CC-BY-NC and cc by nc, cc by nc", "cc by  nc", "under the mit licenses", "apache license, VERSION 2.0",
             "apache license version 20", "x" * 9000 + " cc by nc", "cc by cc by nc by nc", "ccé by nc", "under the MIT\nlicense" * 2, "cc by", "by"]
    rows = odd_documents() + [(500 + i, line, "a", "en") for i, line in enumerate(lines)] + [(500, lines[0], "a", "en"), (501, lines[3], "a", "en")]
    got = scan_licenses(documents(spark, rows)).collect()
    as_text = lambda rows: sorted(map(str, rows))
    assert as_text((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == as_text((r[0], *base_of(r[1])) for r in rows)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_notices_with_words_changed(spark):
    notice = dict(NOTICES)["mit"].split()
    texts = [" ".join(notice), " ".join(["before"] * 30 + notice[:12] + ["extra", "words"] + notice[12:]), " ".join(notice[:9] + notice[11:]),
             " ".join(notice[:12]), " ".join(notice[::-1])]
    got = scan_licenses(documents(spark, [(i, t, "a", "en") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.labels for r in got} == {0: "mit", 1: "mit", 2: "mit", 3: "", 4: ""}
    assert all(r.n_base == 0 for r in got)


def test_short_statements(spark):
    # Made-up licence lines.
    lines = {"This work is licensed under the GNU General Public License, version 3.": "gpl", "Released under the GNU General Public License.": "gpl",
             "Copying is allowed under the terms of the GNU General Public License": "gpl", "Licensed under the BSD License": "bsd",
             "licensed under the Apache License 2.0": "apache-2", "licensed under CC BY 4.0": "cc-by", "licensed under CC-BY-NC 4.0": "cc-by-nc",
             "licensed under the general terms of the public": ""}
    got = scan_licenses(documents(spark, [(i, f"some words before {t} and after", "a", "en") for i, t in enumerate(lines)])).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(lines.values()))
    assert all((r.score >= 0.8) == bool(r.labels) and r.n_base == (r.labels == "cc-by-nc") for r in got)


def test_one_word_changed_in_a_short_statement(spark):
    # Made-up licence lines.
    lines = {"This work is licensed under the Creative Commons Attribution 4.0 International License": "cc-by",
             "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
             "Licensed under the BSD 3-Clause License": "bsd", "licensed under the GNU Lesser General Public License, version 3": "lgpl",
             "licensed under the GNU General Public Licence version 3": "gpl", "licensed under the Eclipse Public License 2.0": "",
             "licensed under the Academic Free License 2.0": ""}
    got = scan_licenses(documents(spark, [(i, t, "a", "en") for i, t in enumerate(lines)])).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(lines.values()))
    assert all(r.n_base == 0 for r in got)


def test_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
