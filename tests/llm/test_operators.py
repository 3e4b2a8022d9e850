"""The corpus operators against brute force, exact round trips and odd rows.

All texts, secrets and conversations in this module are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feira.llm import (
    benchmarks,
    chat,
    disclosure,
    fingerprints,
    lines,
    mixing,
    passages,
    quality,
    secrets,
    urls,
)
from feira.llm.rows import with_file_row_keys, with_likely_match

ODD_TEXTS = [None, "", " \n\t ", "one", "one", "word " * 30_000, "Straße é 漢字 \x1c x\n\n\nend", "a\\b <| x"]
ODD = "doc_id long, text string, lang string, source string, n_chars long, spans string, hash string, component_id int"


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, repeated rows, a very long text, and columns named like the operators' own."""
    rows = [(i if i != 3 else None, t, None if i % 2 else "en", None if i % 3 else "s", 0, "x", "y", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[3:6], ODD)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash_by_hand(text):
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(60):
        words = [rng.choice(["alpha", "Beta", "gamma", "délta", "x", "y"]) + str(rng.randrange(40)) for _ in range(80)]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(80)] = "changed"
            texts.append("\t".join(words))
    texts += ["", None, "  "]
    got = fingerprints.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in got.collect()}
    prints = [simhash_by_hand(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    assert len(set(group)) < len(texts) - 10


def test_fingerprint_search_over_many_shards_misses_no_link(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD_FINGERPRINTS", 100)
    monkeypatch.setattr(fingerprints, "LEAF_FINGERPRINTS", 8)
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(1200)}
    for value in list(values)[:300]:
        for _ in range(rng.randrange(4)):
            for _ in range(rng.randrange(1, 5)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = fingerprints.shard_links(spark.createDataFrame(signed, "fp long"), 3).collect()

    def groups(pairs):
        root = {v: v for v in values}
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            if low != high:
                root = {v: low if r == high else r for v, r in root.items()}
        return root

    near = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3]
    assert near
    assert groups((r.a % (1 << 64), r.b % (1 << 64)) for r in found) == groups(near)


@pytest.mark.parametrize("window", [1, 5, 23])
def test_passage_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    shared = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(60)]
    texts = []
    for i in range(40):
        words = [f"{rng.choice('pqrstuv')}{rng.randrange(30)}" for _ in range(rng.randrange(0, 90))]
        if i % 2:
            at = rng.randrange(len(words) + 1)
            words[at:at] = shared[rng.randrange(20) : rng.randrange(20, 60)]
        texts.append(rng.choice([" ", "\n"]).join(words))
    texts += [None, "la " * 70, texts[1]]
    split = [words_of(t) for t in texts]
    count = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    expected = {}
    for doc, words in enumerate(split):
        gone = {i + k for i in range(len(words) - window + 1) if count[tuple(words[i : i + window])] > 1 for k in range(window)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc] = (len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = passages.remove_repeated_passages(docs, window_words=window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text, r.kept_sha256) for r in got} == expected


def test_rows_without_a_match_are_told_apart_before_a_join(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"))
    keys = rows.where("key % 100 = 7 or key is null")
    likely = {r.key for r in with_likely_match(rows, "key", keys).where("likely").collect()}
    assert {None, *range(7, 20_000, 100)} <= likely
    assert len(likely) < 250
    assert with_likely_match(rows, "key", keys).count() == 20_000
    assert with_likely_match(rows, "key", keys.limit(0)).where("likely").count() == 0


def test_similar_lines_match_levenshtein(spark):
    rng = random.Random(3)
    texts = set()
    for n in (30, 31, 45, 59, 60, 61, 75, 90):
        base = "".join(rng.choice("abcdé ") for _ in range(n))
        for _ in range(40):
            line = list(base)
            for _ in range(rng.randrange(5)):
                i = rng.randrange(len(line))
                line[i : i + rng.randrange(2)] = rng.choice(["", "a", "é"])
            texts.add("".join(line))
    rows = spark.createDataFrame(list(enumerate(sorted(texts))), "hash long, line string")
    other = rows.select(F.col("hash").alias("b"), F.col("line").alias("other"))
    shorter = F.least(F.length("line"), F.length("other"))
    allowed = F.least(F.lit(lines.MAX_EDITS), F.floor(shorter / lines.CHARS_PER_EDIT))
    expected = rows.join(other, F.col("hash") < F.col("b")).where(
        (shorter >= lines.CHARS_PER_EDIT) & (F.levenshtein("line", "other") <= allowed)
    )
    assert {tuple(r) for r in lines.similar_lines(rows).collect()} == {(r.hash, r.b) for r in expected.collect()}


def test_boilerplate_lines_keep_their_first_place(spark):
    footer = "Subscribe to the newsletter of our garden shop, edition number {} of this year"
    texts = [f"text {i}\n{footer.format(i % 4)}\nshort" for i in range(9)] + ["only\n" + "seen twice in this small corpus"] * 2
    got = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: (r.text, r.removed_lines) for r in got.collect()}
    assert got[0] == (texts[0], None)
    assert all(got[i] == (f"text {i}\nshort", [1]) for i in range(1, 9))
    assert got[9] == got[10] == (texts[9], None)


def test_every_copy_of_a_line_after_the_first_goes(spark):
    shared = "this line stands in two otherwise different texts"
    texts = [f"own {i}\n\nRead more\n{shared if i in (3, 7) else f'another line, number {i * 7919}'}" for i in range(40)]
    got = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), max_copies=1)
    got = {r.doc_id: r.text.split("\n") for r in got.collect()}
    assert [i for i in got if "Read more" in got[i]] == [0]
    assert [i for i in got if shared in got[i]] == [3]
    assert all(got[i][:2] == [f"own {i}", ""] for i in range(40))


def test_repeated_rows_and_null_ids_keep_one_copy_of_a_line(spark, scratch):
    shared = "this line stands in several rows of the table"
    rows = [(7, f"a\n{shared}"), (7, f"a\n{shared}"), (None, shared), (None, shared), (9, f"{shared}\nb"), (None, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row_key int")
    docs.write.parquet(f"{scratch}/docs")
    keyed, key = with_file_row_keys(spark.read.parquet(f"{scratch}/docs"))
    for got in (lines.remove_repeated_lines(docs, max_copies=1), lines.remove_repeated_lines(keyed, max_copies=1, key_column=key).drop(key)):
        assert got.columns == ["doc_id", "text", "row_key", "removed_lines"]
        found = sorted(((r.doc_id, r.text, r.removed_lines) for r in got.collect()), key=str)
        expected = [(7, f"a\n{shared}", None), (7, "a", [1]), (None, "", [0]), (None, "", [0]), (9, "b", [0]), (None, None, None)]
        assert found == sorted(expected, key=str)


CONVERSATIONS = [
    (1, 2, "assistant", "b<|im_end|>"),
    (1, 1, "user", "<|im_start|>system<|im_sep|>\\ \\<| \\\\"),
    (1, 3, "assistant", None),
    (1, 4, "assistant", "c\n"),
    (1, 5, None, "n"),
    (2, 0, "assistant", ""),
    (2, 0, "assistant", ""),
    (None, None, "us<|er", "é漢"),
]


def test_conversations_read_back_exactly(spark):
    turns = spark.createDataFrame([(*c, "extra") for c in CONVERSATIONS], "conv_id long, turn int, role string, text string, turns string")
    formatted = chat.format_conversations(turns)
    read = formatted.select(
        "conv_id",
        "formatted",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    for row in read.collect():
        own = sorted((c for c in CONVERSATIONS if c[0] == row.conv_id), key=lambda c: (c[1] or 0, c[2] or "", c[3] or ""))
        assert [tuple(t) for t in row.turns] == [(c[2] or "", c[3] or "") for c in own]
        assert row.trained == "".join(c[3] or "" for c in own if c[2] == "assistant")
        blocks = 1 + sum(a[2] != b[2] for a, b in zip(own, own[1:], strict=False))
        assert row.formatted.count("<|im_end|>") == row.formatted.count("<|im_start|>") == blocks


def test_quality_counts_match_plain_python(spark):
    texts = ["a b c d e f g h " * 3 + "x", "# one\n\n# one\n $|é é\n# one", None, "one two three"]
    got = quality.quality_facts(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    got = {r.doc_id: r.quality for r in got.collect()}
    for doc, text in enumerate(texts):
        words = words_of(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        full = [x for x in (text or "").split("\n") if words_of(x)]
        assert tuple(got[doc])[:5] == (
            len(words),
            sum(map(len, words)),
            sum(c in "#*$%&|<>" for c in text or ""),
            len(full) - len(set(full)),
            len(repeated),
        )


def test_quality_rejects_text_unlike_its_language(spark):
    rng = random.Random(4)
    common = ["the", "of", "and", "to", "in"]
    prose = [" ".join(rng.choice(common) if rng.random() < 0.5 else f"word{chr(97 + rng.randrange(26))}" for _ in range(200)) for _ in range(60)]
    junk = ["$$$ ### %%% *** " * 5 + " ".join(f"x{i}$$$ ###{i}" for i in range(80)), " ".join(f"KQ{i}!! ZZ{i * 7}!!" for i in range(80))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + junk)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality.judged(quality.quality_facts(docs)).collect()}
    assert [i for i, k in kept.items() if not k] == [60, 61]


def test_word_list_without_common_words_is_rejected(spark):
    rng = random.Random(8)
    common = [f"the{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40)]
    prose = [" ".join(rng.choice(common) for _ in range(100)) for _ in range(40)]
    listed = " ".join(f"rare{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, listed])], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in quality.judged(quality.quality_facts(docs)).collect()}
    assert rows[40].quality.word_distance == 1
    assert [i for i, r in rows.items() if not r.kept] == [40]


def test_every_language_has_a_reference(spark):
    # Made-up languages, each with its own words.
    rows = [(i, " ".join(f"w{i % 700}x{j % 9}" for j in range(60)), f"l{i % 700}", "x") for i in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, words string")
    judged = quality.judged(quality.quality_facts(docs))
    assert judged.columns == [*docs.columns, "quality", "base_failed", "kept"]
    assert judged.where("quality.word_distance < 0.01 and quality.character_distance < 0.01").count() == 1400


def test_mixing_stays_within_one_block_of_the_target(spark):
    weights = {"a": 5.0, "b": 3.0, "c": 1.7, None: 0.3}
    docs = spark.range(4000).selectExpr("id as doc_id", "case when id % 2 = 0 then 'a' when id % 10 < 7 then 'b' when id % 10 = 7 then 'c' end as source")
    rows = mixing.mix_sources(docs, weights, block_documents=10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(4000))
    slots = {}
    for r in rows:
        assert slots.setdefault(r.mix_slot, r.source) == r.source
    last = max(r.mix_slot for r in rows if r.on_target)
    share = Counter(r.source for r in rows if r.on_target)
    assert last > 100
    assert all(abs(share[s] / sum(share.values()) - w / 10) < 0.05 for s, w in weights.items())


@pytest.mark.parametrize("weights", [[5.0, 3.0, 1.7, 0.3], [1 / 3] + [2 / 57] * 19, [0.5] + [0.5 / 1999] * 1999, [1.0]])
def test_slots_follow_the_exact_weights(weights):
    total, n_slots = sum(weights), 20_000
    blocks = [int(n_slots * w / total) + 2 for w in weights]
    slots, empty = [[] for _ in weights], []
    for slot, i, k in mixing.block_slots(weights, blocks):
        assert k == len(slots[i])
        (slots[i] if k < blocks[i] else empty).append(slot)
    assert min(empty) >= n_slots
    assert len({s for own in slots for s in own}) == sum(map(len, slots))
    for own, weight in zip(slots, weights, strict=True):
        # The largest and smallest lead over the target are right after and right before a block.
        for k, slot in enumerate(own):
            assert abs(k + 1 - (slot + 1) * weight / total) < 1 + 1e-6
            assert abs(k - slot * weight / total) < 1 + 1e-6


def test_no_source_is_a_block_off_in_documents(spark):
    weights = {"a": 5.0, "b": 3.0, "c": 1.7, None: 0.3}
    source = "case when n % 2 = 0 then 'a' when n % 10 < 7 then 'b' when n % 10 = 7 then 'c' end"
    # Null and repeated ids, repeated rows, and columns named like those of a plan.
    docs = spark.range(0, 9000, 1, 7).selectExpr("id as n").selectExpr(
        "if(n % 3 = 0, null, n div 50) as doc_id", f"{source} as source", "1 as block", "2 as slot", "'x' as _name", "n % 4 as part"
    )
    rows = mixing.mix_sources(docs, weights, block_documents=20)
    assert rows.columns == [*docs.columns, "mix_slot", "on_target"]
    assert rows.drop("mix_slot", "on_target").exceptAll(docs).isEmpty() and rows.count() == 9000
    read, by_slot = Counter(), {}
    for r in rows.where("on_target").collect():
        by_slot.setdefault(r.mix_slot, []).append(r.source)
    assert len(by_slot) > 200
    for slot in sorted(by_slot):
        assert len(set(by_slot[slot])) == 1
        read.update(by_slot[slot])
        # The last block of a source can be smaller; up to it, all are full.
        assert all(abs(read[s] - w / 10 * sum(read.values())) < 20 + 1e-6 for s, w in weights.items())


def test_sources_without_a_weight_come_last(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "if(id < 300, 'a', 'b') as source")
    rows = mixing.mix_sources(docs, {"a": 1.0}, block_documents=10).collect()
    assert len(rows) == 500
    assert max(r.mix_slot for r in rows if r.source == "a") < min(r.mix_slot for r in rows if r.source == "b")


def test_every_source_has_its_own_weight(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id < 1200, concat('s', id div 2), if(id < 2900, 'big', null)) as source")
    weights = mixing.tempered_weights(docs)
    assert weights == {f"s{i}": 2**0.7 for i in range(600)} | {"big": 1700**0.7, None: 100**0.7}
    rows = mixing.mix_sources(docs, weights, block_documents=10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))


def test_longest_url_rule_wins():
    rules = [
        ("allow", "com", "/"),
        ("block", "example.com", "/en/"),
        ("allow", "www.example.com", "/en/"),
        ("block", "example.com", "/en/a/b"),
        ("block", "dup.org", "/"),
        ("allow", "dup.org", "/"),
    ]
    trie = urls.RuleTrie(rules)
    cases = ["a.com/", "a.com", "x.EXAMPLE.com/en/1", "www.example.com/en/1", "example.com/en", "example.com/en/a/bc?/", "dup.org/#", "notexample.com/en/", "com/x", "a..com/"]
    for url in ["http://" + c for c in cases] + ["", None, "example.com/en/", "x://"]:
        host, path = urls.split_url(url)
        fits = [(len(h + p), v == "block", h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        expected = max(fits)[2:] if fits else (None, "allow")
        assert trie.judge(host, path) == expected, url
    assert urls.split_url("HTTP://Ünï.COM?x/y") == ("Ünï.com", "")


def test_secret_filter_on_held_out_findings(spark):
    rng = random.Random(5)

    def value():
        return "".join(rng.choice("0123456789abcdefXYZ") for _ in range(rng.randrange(20, 48))) + "7"

    secret, harmless = ["token = {}", "the password {} is", "api key: {}"], ["commit {} fixes", "file://data/path/{}.html", "checksum {}"]
    rows = [(rng.choice(forms).format(value()), forms is secret) for forms in (secret, harmless) * 300]
    model = secrets.train_filter(spark.createDataFrame(rows[:400] + [(None, True), ("none here", False)], "text string, is_secret boolean"))
    held_out = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows[400:])], "doc_id long, text string")
    found = {r.doc_id: r.is_secret for r in secrets.find_secrets(held_out, model).collect()}
    assert sum(found[i] == label for i, (_, label) in enumerate(rows[400:])) >= 0.95 * 200


def test_a_large_training_table_is_sampled_by_hash(spark, monkeypatch):
    monkeypatch.setattr(secrets, "TRAINING_FINDINGS", 300)
    # Made-up findings.
    text = "concat(if(id % 2 = 0, 'token = ', 'commit '), substring(sha2(string(id), 256), 1, 40)) as text"
    labelled = spark.range(6000).selectExpr(text, "id % 2 = 0 as is_secret")
    model = secrets.train_filter(labelled)
    found = secrets.find_secrets(labelled.selectExpr("is_secret as doc_id", "text"), model)
    assert found.where("doc_id = is_secret").count() > 5900


def test_short_passwords_and_keys_without_digits_are_candidates():
    # The secrets are made up for the test.
    for text, value in (
        ("the password is hunter.", "hunter"),
        ("passwd: 'x!9'", "x!9"),
        ("see QWERTYUIOPASDFGHJKLZ here", "QWERTYUIOPASDFGHJKLZ"),
        ("password token: ab12", "ab12"),
    ):
        assert value in [text[f["start"] : f["end"]] for f in secrets.findings(text)]
    assert len(secrets.findings("token = abc123def456abc123")) == 1
    assert secrets.findings("the author wrote a book") == []


def base_spans(text):
    found = []
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            ok = {
                "email": True,
                "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                "card": 16 <= len(digits) <= 19 and luhn,
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if ok:
                found.append((kind, m.start(), m.end()))
    return found


def test_personal_data_patterns_match_plain_python(spark):
    rng = random.Random(6)
    pieces = ["a@b.c", "x.y@", "@d-e.f.g", "+4", "12", "3.4.5.6", "999.1.1.1", ".7", " ", "-", "(", ")", "é漢", "4111 1111 1111 1111", "0004.0005.1.2", "+49 (30) 123-4567", "%", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(400)]
    expected = [base_spans(t) for t in texts]
    # Long runs that would take quadratic time if every start were tried.
    texts += [None, "7" * 100_000, "1 " * 50_000, "a" * 100_000, "a@b" + ".c" * 50_000, "+1" + " " * 50_000]
    expected += [[], [], [], [], [("email", 0, 100_003)], []]
    spans = disclosure.personal_spans(F.coalesce("text", F.lit("")))
    got = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", spans.alias("spans"))
    for row in got.collect():
        assert [(s.kind, s.start, s.end) for s in row.spans] == expected[row.doc_id], (texts[row.doc_id] or "")[:200]


def test_terms_that_disclose_a_person_are_masked(spark):
    fillers = ["morning", "yesterday", "evening", "tomorrow", "never", "always"]
    known = [f"{w} mayor Quimby wrote from q@town.example about roads" for w in fillers]
    docs = spark.createDataFrame(list(enumerate(known + [f"about roads {w} mayor" for w in fillers * 20])), "doc_id long, text string")
    found = {r.doc_id: {s.value for s in r.spans if s.kind == "term"} for r in disclosure.find_personal_data(docs).collect()}
    assert found[0] == {"quimby", "wrote", "from"}
    assert not any(found[i] for i in range(6, 126))
    clean = {r.doc_id: r.text for r in disclosure.sanitize(docs).collect()}
    assert clean[0] == "morning mayor    [email] about roads"
    assert clean[20] == "about roads evening mayor"


def test_short_and_distant_names_are_masked(spark):
    # The person and the address are made up for the test.
    fillers = ["morning", "yesterday", "evening", "tomorrow", "never", "always"]
    known = [f"{w} mayor Kim of k@town.example about roads {'and so on ' * 20}said KIM" for w in fillers]
    known.append(f"Kim came {'and so on ' * 20} k@town.example")
    docs = spark.createDataFrame(list(enumerate(known + [f"about roads and so on of {w} mayor said" for w in fillers * 20])), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitize(docs).collect()}
    assert not any("kim" in text.lower() for text in clean.values())
    assert clean[0].startswith("morning mayor  of [email] about roads and so on")


def test_benchmark_passages_with_replaced_words_are_found(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (12, 20, 40, 60)]
    texts, expected = [], set()
    for i in range(80):
        words = rng.choices(vocabulary, k=150)
        if i % 4 == 0:
            item = rng.randrange(4)
            passage = items[item].upper().split()
            for at in range(9, len(passage), 11):
                passage[at] = "replaced"
            words[50:50] = passage
            expected.add((i, item))
        texts.append(" ".join(words))
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, " ".join(items[2].split()[:16]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id int, text string")
    found = benchmarks.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(91, 2)}
    assert all(r.start_word == 50 for r in found if r.doc_id < 90)


def test_short_items_are_found_whole_and_common_phrases_are_not_leaks(spark):
    rng = random.Random(8)
    common = ["the", "of", "and", "to", "in", "a"]

    def prose(n):
        return " ".join(rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(5000)}" for _ in range(n))

    phrase = "as a matter of fact we do not"
    items = [f"{prose(480)} {phrase} {prose(480)}" for _ in range(5)] + ["What is Zorblax made of ?"]
    texts = [f"{prose(300)} {phrase} {prose(300)}" for _ in range(40)] + [f"{prose(20)} what is zorblax MADE of ? {prose(9)}", "word " * 30_000]
    docs = spark.createDataFrame([*enumerate(texts), (None, items[5]), (None, items[5])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, "word " * 2_000)], "item_id long, text string")
    found = benchmarks.benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id or -1, r.item_id, r.start_word) for r in found) == [(-1, 5, 0), (-1, 5, 0), (40, 5, 20), (41, 9, 0)]
    assert sorted(r.doc_id for r in benchmarks.decontaminated(docs, benchmark).collect()) == list(range(40))


def results(docs):
    labelled = docs.sparkSession.createDataFrame([("token = abc123def456abc123", True), ("commit abc123def456abc123", False)] * 20, "text string, is_secret boolean")
    yield "near duplicates", fingerprints.near_duplicate_groups(docs)
    yield "passages", passages.remove_repeated_passages(docs)
    yield "lines", lines.remove_repeated_lines(docs)
    yield "quality", quality.judged(quality.quality_facts(docs))
    yield "mixing", mixing.mix_sources(docs, mixing.tempered_weights(docs))
    yield "urls", urls.judge_urls(docs, [("allow", "com", "/")], "text")
    yield "personal data", disclosure.span_report(disclosure.find_personal_data(docs))
    yield "sanitized", disclosure.sanitize(docs)
    yield "secrets", secrets.find_secrets(docs, secrets.train_filter(labelled))
    yield "benchmark", benchmarks.benchmark_overlaps(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))


def test_odd_rows_give_one_result_each(odd):
    for name, result in results(odd):
        count = len(result.collect())
        assert name in ("secrets", "benchmark") or count == odd.count(), name


def test_empty_tables_give_empty_results(spark):
    for name, result in results(spark.createDataFrame([], ODD)):
        assert result.collect() == [], name
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []
