"""Corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest

from kegline.llm import (
    licenses, line_templates, mixing, near_duplicates, packing, personal_data, quality_model, quality_rules, url_filter,
    vector_search,
)
from tests.conftest import data_root

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, size STRING, bucket INT"


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """Rows with two extra columns whose names the operators use inside."""
    rows = [(i, t, "en", source(i), len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    base = prose(rng, 200)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    return [None, "", "  \n ", "one", "one", "One two", base, base.upper(), near, prose(rng, 60), prose(rng, 30000), "a" * 50000]


# ---------------------------------------------------------------- packing


def fewest(items, capacity):
    best = [len(items)]

    def go(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for b in {r: j for j, r in enumerate(rooms) if r >= items[i]}.values():
            rooms[b] -= items[i]
            go(i + 1, rooms)
            rooms[b] += items[i]
        go(i + 1, [*rooms, capacity - items[i]])

    go(0, [])
    return best[0]


def test_packing_is_optimal_on_small_cases():
    rng = random.Random(2)
    for _ in range(150):
        items = sorted((rng.randint(1, 30) for _ in range(rng.randint(1, 10))), reverse=True)
        packed = packing.pack_lengths(dict(Counter(items)), 30)
        assert all(sum(p) <= 30 for p, _ in packed)
        assert Counter(s for p, t in packed for s in p for _ in range(t)) == Counter(items)
        assert sum(t for _, t in packed) == fewest(items, 30)


def test_pieces_rebuild_documents_and_fill_sequences_without_gaps(spark, odd_texts):
    import tiktoken

    ranks = packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=packing.SPECIAL_TOKENS)
    rows = packing.pack_documents(documents(spark, odd_texts), keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(odd_texts):
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [x for p in pieces for x in p["ids"]] == [*encoding.encode_ordinary(text or ""), 2]
        assert all(p["length"] == 1024 for p in pieces[1:])
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def test_token_ids_are_placed_without_passing_through_python(spark, odd_texts):
    packed = packing.pack_documents(documents(spark, odd_texts), keep_ids=True)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" not in plan and "MapInArrow" not in plan
    given = re.search(r"ArrowEvalPython \[look_up\((.*?)\)#", plan)[1]
    assert "length" in given and "ids" not in given


# ---------------------------------------------------------------- mixing


def test_mix_meets_targets_and_repeats_within_limits(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 400)) for _ in range(300)] + [None, ""]
    docs = documents(spark, texts, source=lambda i: [None, "a", "b", "b", "b", "b"][i % 6])
    rows = mixing.mix_sources(docs, [3, 1, 2]).collect()
    assert len(rows) == len(texts)
    groups = defaultdict(list)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        groups[r["source"]].append(r)
    total = sum(r["size"] for r in rows)
    assert sum(g[0]["target"] for g in groups.values()) == pytest.approx(1.5 * total)
    for g in groups.values():
        assert sum(r["size"] for r in g) == g[0]["source_size"]
        assert abs(sum(r["taken"] for r in g) - g[0]["target"]) <= 1
    mixed = mixing.mixed_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in rows)


# ---------------------------------------------------------------- near duplicates


def test_groups_match_brute_force(spark, odd_texts):
    rng = random.Random(9)
    texts = list(odd_texts)
    for _ in range(15):  # chains of copies with growing differences
        words = prose(rng, 80).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(80)] = "edit"
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                lo, hi = sorted((label[a], label[b]))
                label = [lo if x == hi else x for x in label]
    docs = documents(spark, texts)
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    groups = defaultdict(set)
    for r in rows:
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        groups[bytes(r["group"]) if r["group"] else r["doc_id"]].add(r["doc_id"])
    expected = defaultdict(set)
    for i, x in enumerate(label):
        expected[x].add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(g) for g in expected.values())


def test_many_near_copies_have_few_links(spark, monkeypatch):
    rng = random.Random(12)
    original = prose(rng, 150).split()
    texts = [" ".join(original)]
    for i in range(200):
        words = list(original)
        words[rng.randrange(150)] = f"edit{i}"
        texts.append(" ".join(words))
    followed = []
    components = near_duplicates._components
    monkeypatch.setattr(near_duplicates, "_components", lambda links: followed.append(links.count()) or components(links))
    groups = {r["group"] for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert len(groups) == 1
    assert sum(followed) < 3 * len(texts)


def test_centre_is_the_member_that_meets_most_others(spark):
    rows = [("x", c, c, 4) for c in "abcd"] + [("y", c, c, 3) for c in "bef"] + [("z", "g", "b", 2), ("z", "b", "b", 2)]
    members = spark.createDataFrame(rows, "bucket STRING, class STRING, label STRING, n INT")
    pairs = {tuple(r) for r in near_duplicates.pairs_with_centre(members).collect()}
    assert pairs == {("a", "b"), ("b", "c"), ("b", "d"), ("b", "e"), ("b", "f")}


def test_rare_shingle_pairs_lose_no_similar_pair(spark):
    rng = random.Random(4)
    shared = rng.sample(range(10**6), 60)
    sets = [sorted({*rng.sample(shared, 50), *rng.sample(range(10**6, 10**7), rng.randint(0, 30))}) for _ in range(40)]
    rows = [(bytes([i]), bytes([i]), s) for i, s in enumerate(sets)]
    found = near_duplicates.pairs_by_rare_shingles(spark.createDataFrame(rows, "class BINARY, label BINARY, shingles ARRAY<BIGINT>"))
    pairs = {(r["a"][0], r["b"][0]) for r in found.collect()}
    for a in range(40):
        for b in range(a + 1, 40):
            common = len(set(sets[a]) & set(sets[b]))
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                assert (a, b) in pairs


# ---------------------------------------------------------------- vector search


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8)).astype("float32")
    vectors[50:150] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = defaultdict(list)
    for r in vector_search.nearest(table.where("vec_id % 100 = 0"), table).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.floor(vectors.astype(float) * 1024).astype(int)
    assert set(found) == {0, 100, 200, 300}
    for q, got in found.items():
        scores = whole @ whole[q]
        assert got == [(i, scores[i]) for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]


# ---------------------------------------------------------------- URL filter


def test_rules_and_trust_along_links(spark):
    link = lambda host: f'<a href="https://{host}/x">'
    rows = [
        (1, "https://Good.ORG/a?b", link("friend.net")), (2, "http://friend.net/a#b", None), (3, "http://bad.com/de/1", None),
        (4, "http://farm.net/a", link("bad.com")), (5, None, None), (6, "no scheme", ""), (7, "http://sub.example.org/es/1", ""),
        (8, "http://notorg/x", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id INT, url STRING, html STRING")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(pages, url_filter.RULES).collect()}
    assert got == {
        1: ("good.org", "/a", "org/", "allow"), 2: ("friend.net", "/a", None, "allow"), 3: ("bad.com", "/de/1", "com/de/", "block"),
        4: ("farm.net", "/a", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("sub.example.org", "/es/1", "example.org/es/", "block"), 8: ("notorg", "/x", None, "allow"),
    }


# ---------------------------------------------------------------- rules, licences, personal data


def test_repeated_words_are_counted_once_each(spark, odd_texts):
    repeated = "a b c d e f g h i " * 3 + "end"
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(documents(spark, [*odd_texts, repeated])).collect()}
    assert got[len(odd_texts)]["n_repeat_words"] == 27
    assert got[0]["n_words"] == 0 and got[0]["base_failed"] and not got[0]["kept"]
    assert got[6]["n_words"] == 200 and got[6]["n_repeat_words"] == 0


def test_stop_words_count_wherever_they_stand(spark):
    rng = random.Random(6)
    table, article = prose(rng, 150), " ".join(f"the {w}" for w in prose(rng, 50).split())
    junk = f"the and {prose(rng, 398)}"
    got = {r["doc_id"]: r["failed_rules"] for r in quality_rules.apply_rules(documents(spark, [f"{table} {article}", junk])).collect()}
    assert got == {0: [], 1: ["stop words"]}


def personal_texts(spark, texts):
    """(kind, text) of all spans of each document."""
    found = {r["doc_id"]: r["spans"] for r in personal_data.personal_spans(documents(spark, texts)).collect()}
    return [[(personal_data.KINDS[s["kind"]], (t or "")[s["start"]:s["end"]]) for s in found[i]] for i, t in enumerate(texts)]


def test_passwords_names_and_addresses(spark):
    # Made-up credentials, people and addresses.
    texts = {
        'password = "hunter2"': [("secret", "hunter2")], "pwd: correct-horse": [("secret", "correct-horse")],
        "api_key=abcdEFGHijklMNOPqrst": [("secret", "abcdEFGHijklMNOPqrst")],
        "Yesterday my neighbour Mary Jones went home.": [("name", "Mary Jones")],
        "She lives at 12 Main Street, Springfield.": [("address", "12 Main Street")],
        "Er wohnt in der Bergstraße 12, 80331 München.": [("address", "Bergstraße 12")],
        "Dr. Petra von Hagen, 5 rue de la Paix, Paris": [("name", "Petra von Hagen"), ("address", "5 rue de la Paix")],
    }
    assert personal_texts(spark, list(texts)) == list(texts.values())
    for text, spans in texts.items():  # a corpus of one document
        assert personal_texts(spark, [text]) == [spans]


def test_plain_prose_and_odd_texts_hold_no_personal_data(spark, odd_texts):
    plain = [
        "The secret: practice every day. Password: required", "max_tokens: 512", "Victoria Station opened in May.",
        "The 12 Wall Street Journal articles of 2020 were long.", "In The Morning We Went To Paris", "1 2 3 " * 20000, "A: " * 20000, "Mary " * 20000,
    ]
    texts = [*odd_texts, *plain[:-1]]
    assert personal_texts(spark, texts) == [[] for _ in texts]
    assert len(personal_texts(spark, plain)) == len(plain)
    assert personal_data.personal_spans(documents(spark, [])).collect() == []


def test_personal_data_of_one_place_is_found_once(spark):
    # A made-up token that is both a long string and an announced value, and an address that holds a given name.
    token = "a1b2c3d4e5f6a7b8c9d0"
    got = personal_texts(spark, [f'token = "{token}"', "Write to mary@example.org at 7 Victoria Park Road, London", *[f'token = "{token}"'] * 2])
    assert got == [[("secret", token)], [("email", "mary@example.org"), ("address", "7 Victoria Park Road")], *[[("secret", token)]] * 2]


def test_licences_by_phrase_and_by_reworded_notice(spark):
    texts = [
        None, "Released Under the MIT-License. under the mit license", "nothing",
        "x\nThis work is licensed by the GNU General Public License version 3 only", "CC BY-NC 4.0", "under the mit licenses",
    ]
    got = {r["doc_id"]: r for r in licenses.scan(documents(spark, texts)).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["labels"]) == (2, 1, 5, "mit")
    assert got[3]["base_labels"] == "" and got[3]["labels"] == "gpl-3" and 0.8 <= got[3]["score"] < 1
    assert [got[i]["labels"] for i in (0, 2, 4, 5)] == ["", "", "cc-by-nc", ""]


def test_notices_may_wrap_and_similar_ones_are_told_apart(spark):
    notices = {label: text for label, text in licenses.NOTICES}
    wrapped = [textwrap.fill(f"{'word ' * 30}\n{notices[label]}", 72) for label in ("mit", "bsd", "gpl-3")]
    by, by_nc = notices["cc-by"], notices["cc-by-nc"]
    texts = [*wrapped, by, by_nc, f"{by}. {by_nc}", f"{by_nc}\n{by}", f"Licence: CC-BY, NC 4.0\n{by_nc}"]
    got = {r["doc_id"]: r["labels"] for r in licenses.scan(documents(spark, texts)).collect()}
    assert [got[i] for i in range(8)] == ["mit", "bsd", "gpl-3", "cc-by", "cc-by-nc", "cc-by,cc-by-nc", "cc-by,cc-by-nc", "cc-by-nc"]


def test_notice_in_a_very_long_text(spark):
    rng = random.Random(17)
    notice = dict(licenses.NOTICES)["cc-by-nc"]
    text = f"{prose(rng, 30000)} {notice} {prose(rng, 20000)}"
    assert licenses.scan(documents(spark, [text])).first()["labels"] == "cc-by-nc"


def test_personal_data_formats_and_learned_secrets(spark):
    # Every address, number and token here is made up for the test.
    token = "0123456789abcdef0123456789abcdef01234567"
    texts = ["é a.b@c.de@f.gh 300.1.1.1 10.0.0.1", "4111 1111 1111 1111 +1 (234) 555-1234", None, f'token = "{token}"', "9" * 5000, "plain words only"]
    spans = {r["doc_id"]: [(personal_data.KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]]
             for r in personal_data.personal_spans(documents(spark, texts)).collect()}
    assert spans[0] == [("email", 2, 10), ("ip", 26, 34)]
    assert spans[1] == [("card", 0, 19), ("phone", 20, 37)]
    assert spans[3] == [("secret", 9, 49)]
    assert spans[2] == spans[4] == spans[5] == []


# ---------------------------------------------------------------- recurring lines


def test_recurring_lines_stay_once_and_copies_stay_whole(spark):
    rng = random.Random(8)
    own = [prose(rng, 60) for _ in range(8)]
    notice = "page {} of this site was printed by user {}"
    texts = [f"{t}\n{notice.format(i, prose(rng, 1))}" for i, t in enumerate(own)]
    copied = f"{prose(rng, 30)}\n{prose(rng, 30)}"
    docs = documents(spark, [*texts, copied, copied, copied, copied, None, ""])
    got = {r["doc_id"]: r["text"] for r in line_templates.cleaned_documents(docs).collect()}
    assert sum("printed by" in got[i] for i in range(8)) == 1
    assert all(got[i].startswith(own[i]) for i in range(8))
    assert [got[i] for i in range(8, 14)] == [copied] * 4 + [None, ""]


def test_copies_are_told_by_likeness_and_not_by_equal_lines(spark):
    rng = random.Random(12)
    lines = [prose(rng, 40) for _ in range(10)]
    # Each copy has one word changed in eight of ten lines, and so few equal lines.
    edited = ["\n".join([*lines[:2], *[f"{x} {prose(rng, 1)}" for x in lines[2:]]]) for _ in range(4)]
    passage = prose(rng, 40)
    others = [f"{passage}\n{prose(rng, 12)}" for _ in range(4)]  # 77 % in common, 0.6 alike
    got = {r["doc_id"]: r["text"] for r in line_templates.cleaned_documents(documents(spark, [*edited, *others])).collect()}
    assert [got[i] for i in range(4)] == edited
    assert sum(passage in got[i] for i in range(4, 8)) == 1


def test_rarer_template_is_found_beside_a_frequent_line(spark):
    rng = random.Random(13)
    frequent, rarer = "all rights reserved by the owner of this site", "all rights reserved and last changed today by {}"
    texts = [f"{prose(rng, 60)}\n{frequent if i < 20 else rarer.format(prose(rng, 1))}" for i in range(28)]
    got = [r["text"] for r in line_templates.cleaned_documents(documents(spark, texts)).collect()]
    assert sum("owner" in t for t in got) == sum("changed" in t for t in got) == 1


def test_documents_needed_depend_on_the_length_of_a_line(spark):
    rng = random.Random(14)
    passage, line = prose(rng, 55), prose(rng, 8)
    texts = [f"{prose(rng, 80)}\n{tail}" for tail in [passage] * 2 + [line] * 2]
    got = [r["text"] for r in line_templates.cleaned_documents(documents(spark, texts)).collect()]
    assert [sum(x in t for t in got) for x in (passage, line)] == [1, 2]


def test_short_lines_go_only_with_a_recurring_block(spark):
    rng = random.Random(15)
    footer = "All content here belongs to the people who wrote it\nRead more\n\nShare"
    code = [f"def {prose(rng, 1)}(x) {{\n  return x + {prose(rng, 6)};\n}}" for _ in range(25)]
    pages = [f"{prose(rng, 60)}\nRead more\n{prose(rng, 60)}\n{footer}" for _ in range(25)]
    got = [r["text"] for r in line_templates.cleaned_documents(documents(spark, [*code, *pages])).orderBy("doc_id").collect()]
    assert got[:25] == code
    assert sum("Share" in t for t in got) == sum("belongs" in t for t in got) == 1
    assert sum(t.count("Read more") for t in got) == 26


def test_very_long_text_of_recurring_lines(spark):
    rng = random.Random(16)
    lines = [prose(rng, 6) for _ in range(40000)]
    texts = ["\n".join(lines)] + [f"{prose(rng, 90000)}\n" + "\n".join(rng.sample(lines, 20000)) for _ in range(3)]
    got = line_templates.without_recurring_lines(documents(spark, texts)).select("_doc.doc_id", "_dropped").collect()
    assert sum(r["_dropped"] for r in got) > 40000


# ---------------------------------------------------------------- quality model


def test_quality_model_on_held_out_documents(spark):
    from kegline.sources import tables

    folder = f"{data_root()}/sf0.01"
    rows = quality_model.quality_scores(spark, folder).where("held_out").join(tables.load(spark, folder, "labels"), "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize("operator", [
    packing.pack_documents, near_duplicates.without_near_duplicates, line_templates.cleaned_documents, licenses.scan,
    quality_rules.apply_rules, personal_data.personal_spans, lambda d: mixing.mixed_documents(d, [3, 1, 2]),
])
def test_empty_table_gives_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_samples_are_dealt_out_once_for_both_sides_of_a_pair(spark):
    texts = spark.range(50).selectExpr("id AS _key_a", "1 AS _key_b", "array(id) AS _x")
    pairs = spark.range(50).selectExpr("id AS _key_a", "1 AS _key_b", "struct(id % 5 AS _key_a, 1 AS _key_b) AS _holder")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        met = line_templates._both_sides(pairs, texts.dropDuplicates(line_templates.KEY))
        plan = met._jdf.queryExecution().executedPlan().toString()
        assert sorted((r["_x"][0], r["_y"][0]) for r in met.collect()) == [(i, i % 5) for i in range(50)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert plan.count("Exchange hashpartitioning") == 4  # pairs for either side, and the same one of the texts twice
