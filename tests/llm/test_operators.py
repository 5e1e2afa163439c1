"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetledger.llm import mixing, packing, quality_classifier, quality_rules, secrets, sharding, simhash, url_filter, versions
from fleetledger.llm.components import connected_components

#: Null, empty, blank, repeated and long texts, with a column whose name clashes with a result's.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "no id here"), (5, "a b c a b c a b"), (6, "wörter " * 30_000)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, text, "en", "src", "clash", 1) for k, text in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string, fingerprint long")


def test_quality_measurements_match_a_plain_count(odd):
    found = quality_rules.ledger(quality_rules.measure(odd)).collect()
    assert len(found) == len(ODD)
    texts = dict(ODD)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + d for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for d in range(3)}
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(words), len(covered), sum(map(len, words)))
        assert bool(row.failure_bits & 1) == (len(words) < 50)


def test_ablation_counts_rules_on_their_own(spark):
    rules = {rule.name: 1 << k for k, rule in enumerate(quality_rules.RULES)}
    bits = [rules["few_words"], rules["few_words"] | rules["symbols"], 0]
    found = quality_rules.ablation(spark.createDataFrame([(b,) for b in bits], "failure_bits long"), "v1").collect()
    by_rule = {row.rule: (row.fails, row.rejected_by_it_alone) for row in found}
    assert by_rule == dict.fromkeys(rules, (0, 0)) | {"few_words": (2, 1), "symbols": (1, 0)}


def test_components_of_paths_stars_and_loops(spark):
    random.seed(2)
    edges = [(i, i + 1) for i in range(60)] + [(900, 500 + i) for i in range(200)] + [(7000, 7000)]
    edges += [(random.randrange(2000, 2300), random.randrange(2000, 2300)) for _ in range(150)]
    root = {x: x for edge in edges for x in edge}

    def find(x):
        return x if root[x] == x else find(root[x])

    for u, v in edges:
        low, high = sorted((find(u), find(v)))
        root[high] = low
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {row.node: row.component for row in found} == {x: find(x) for x in root if x != 7000}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_links_reach_all_fingerprints_two_bits_apart(spark):
    random.seed(4)
    values = {0, -1, -(1 << 63)}
    for _ in range(40):
        value = random.getrandbits(64)
        for _ in range(8):
            values.add(value - (1 << 64) if value >> 63 else value)
            value ^= 1 << random.randrange(64)
    values = sorted(values)
    group = {v: v for v in values}
    for _ in values:
        before = dict(group)
        for x in values:
            group[x] = min(group[y] for y in values if ((x ^ y) & (1 << 64) - 1).bit_count() <= 2)
        if before == group:
            break
    links = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == group


def test_near_duplicates_of_unusual_texts(odd):
    found = {row.doc_id: row for row in simhash.near_duplicates(odd).collect()}
    assert {found[k].component_id for k in (1, 2, 3)} == {1}
    assert found[1].fingerprint == "0" * 16 and found[4].component_id == 4


def test_packing_places_each_token_once(odd):
    tokenizer = packing.read_tokenizer()
    encode = packing.word_encoder(tokenizer)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), tokenizer).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in dict(ODD).items():
        if doc_id is None:
            continue
        ids, at = encode((text or "").encode()) + packing.END_ID.to_bytes(4, "little"), 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids) // 4
            assert row.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + row.length)])
            at += row.length
        assert at == len(ids) // 4
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.CAPACITY


def test_words_are_encoded_as_the_whole_text_is():
    from tokenizers import Tokenizer

    tokenizer = packing.read_tokenizer()
    texts = ["It's 42% ΟΔΟΣ İstanbul été!!  x\x1cy don't###", "<|endoftext|>a b<|endoftext|>", "ÀÉ'll…  𝄞 ǅ"]
    full = Tokenizer.from_str(tokenizer)
    for text in texts:
        ids = np.frombuffer(packing.word_encoder(tokenizer)(text.encode()), "<u4").tolist()
        assert ids == full.encode(text, add_special_tokens=False).ids


def test_shards_claim_equal_shares_and_keep_most_keys(odd):
    names = [f"s{k}" for k in range(9)]
    nine = Counter(sharding.claim_slots(names, 1009))
    assert max(nine.values()) - min(nine.values()) <= 1
    before, after = sharding.claim_slots(names, 1009), sharding.claim_slots(names[:-1], 1009)
    assert sum(x != y for x, y in zip(before, after, strict=True) if x != 8) < 1009 / 4
    with pytest.raises(ValueError):
        sharding.claim_slots(names, 1000)
    found = sharding.assign_shards(odd, names)
    assert found.count() == len(ODD) and found.where("doc_id = 4").distinct().count() == 1


def test_mixing_reaches_its_targets(spark, odd):
    rng = random.Random(1)
    vocabulary = {"en": "the of and house tree", "de": "der und haus baum nicht"}
    rows = [(k, " ".join(rng.choices(vocabulary[lang].split(), k=40)), lang) for k in range(300) for lang in [("en", "de")[k % 5 == 0]]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labelled = documents.where("doc_id < 100").select("doc_id", F.col("lang").alias("domain"))
    rates = mixing.mixing_rates(documents, labelled, {"en": 0.5, "de": 0.5})
    totals = rates.agg(*[F.sum(F.expr(f"tokens * rate * share_{d}")).alias(d) for d in ("en", "de")]).first()
    assert abs(totals.en - totals.de) < 0.01 * totals.en and rates.agg(F.min("rate")).first()[0] >= 1
    assert mixing.mix(documents, rates).columns == documents.columns
    none = odd.select("doc_id", F.lit("en").alias("domain")).where("false")
    assert mixing.mixing_rates(odd, none, {"en": 1.0}).count() == len({k for k, _ in ODD})
    assert mixing.mixing_rates(odd.where("false"), none, {"en": 1.0}).count() == 0


def test_rules_decide_before_the_address_model(spark):
    rows = [(1, "https://WWW.Example.com/en/1?x#y"), (2, "http://blog.example.com/en/2"), (3, "http://a.com/x"), (4, "http://b.net/fr/"),
            (5, None), (6, "no address"), (7, "http://casino.example.org/"), (8, "http://notexample.com/en/"), (9, "http://a.com")]
    labelled = [(f"http://casino{k}.org/", 1) for k in range(20)] + [(f"http://library{k}.org/", 0) for k in range(20)]
    found = url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(labelled, "url string, blocked int"))
    by_id = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in found.collect()}
    assert by_id[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert by_id[2][2:] == ("example.com/en/", "block") and by_id[3][2:] == ("com/", "allow") and by_id[4][2:] == ("net/fr/", "block")
    assert by_id[5] == by_id[6] == ("", "", None, "allow") and by_id[7][2:] == (None, "block")
    assert by_id[8][2:] == ("com/", "allow") and by_id[9][:3] == ("a.com", "", None)


def test_quality_classifier_on_held_out_labels(spark, data_root, odd):
    base = f"{data_root}/sf0.01"
    documents, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    weights = quality_classifier.fit_text_classifier(documents, labels.where("doc_id % 2 = 0"))
    judged = quality_classifier.classify(documents, weights).select("doc_id", "kept").join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = judged.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    assert quality_classifier.classify(odd, weights).count() == len(ODD)
    assert quality_classifier.classify(odd.where("false"), weights).count() == 0


def test_secret_scan_tells_keys_from_numbers(spark, odd):
    rng = random.Random(6)
    # Invented credentials and order numbers.
    rows = []
    for k in range(80):
        secret = "".join(rng.choices("0123456789abcdef", k=40))
        rows.append((k, f'set token = "{secret}" now' if k % 2 else f"your order {rng.randrange(10**15, 10**16)} has left", "src"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labelled = secrets.candidates(documents.where("doc_id < 40")).withColumn("real", F.col("doc_id") % 2)
    found = secrets.scan(documents.where("doc_id >= 40"), labelled).collect()
    assert len(found) == 40 and all(row.secret == bool(row.doc_id % 2) for row in found)
    assert secrets.candidates(odd).count() == 0


def test_secrets_attached_to_their_keys_are_candidates(spark):
    # Invented credentials.
    key = "11ac0d9e8b7f6a5c4d3e2f1a0b9c8d7e"
    texts = {
        f'token="{key}"': key, f'{{"api_key":"{key}","size":3}}': key, f"password:{key}": key, f"see https://user:{key}@host/x": key,
        f"token = '{key}=='": f"{key}==", "the password is hunter, ok": "hunter", "secret=abcdefghijklmnopqrst": "abcdefghijklmnopqrst",
        "https://user:opensesame@host": "opensesame", f"https://host/x?auth={key}&page=2": key,
    }
    rows = [(k, text, "src") for k, text in enumerate([*texts, "nothing to see here, only plain words"])]
    found = secrets.candidates(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    values = defaultdict(set)
    for row in found:
        values[row.doc_id].add(row.value)
    assert all(value in values[k] for k, value in enumerate(texts.values())), values
    assert len(texts) not in values


def test_differences_equal_those_of_sets(spark, odd):
    rng = random.Random(8)
    rows = []
    for k in range(60):
        lines = [f"line {rng.randrange(60)}" for _ in range(rng.choice([0, 1, 5, 80]))]
        rows.append((k % 50, "\n".join(lines), "\n".join(lines[: len(lines) // 2] + [f"new {rng.randrange(60)}" for _ in range(rng.randrange(90))])))
    documents = spark.createDataFrame(rows, "doc_id long, text string, other string")
    found = versions.compare_versions(documents, ["doc_id", "text", "other"], "text", {"other": "near"}).collect()
    assert len(found) == len(rows)
    for row in found:
        a, b = ({line for line in text.split("\n") if line} for text in (row.text, row.other))
        assert row.near == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1.0)
        assert (row.fingerprint == row.other_fingerprint) == (a == b)
    # Few differences are recovered from the fingerprints themselves.
    known = [row for row in found if row.other_differs is not None]
    assert any(row.other_differs for row in known) and len(known) < len(found)
    for row in known:
        assert len(row.other_differs) == len({x for x in row.text.split("\n") if x} ^ {x for x in row.other.split("\n") if x})
    digests = documents.select(versions.digests(F.col("text")).alias("a"), versions.digests(F.col("other")).alias("b"), "text", "other")
    for row in digests.select("text", "other", F.size(versions.differing("a", "b")).alias("n")).collect():
        assert row.n == len({x for x in row.text.split("\n") if x} ^ {x for x in row.other.split("\n") if x})
    assert versions.compare_versions(odd.withColumn("other", F.col("text")), ["doc_id"], "text", {"other": "near"}).where("near = 1").count() == len(ODD)


def test_an_edit_leaves_most_digests_of_a_long_paragraph(spark):
    rng = random.Random(9)
    # Made-up texts without a sentence's end: words, a script without blanks, and a few words over and over.
    words = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(600))
    letters = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(4000))
    runs = " ".join(word for word in ("orre", "tha", "wehr", "lumo", "pina", "sedu", "kari", "voto") for _ in range(800))
    rows = [(k, text, text[:100] + "X" + text[100 : len(text) * 3 // 4]) for k, text in enumerate((words, letters, runs))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, other string")
    found = versions.compare_versions(documents, ["doc_id"], "text", {"other": "near"}).collect()
    assert len(found) == 3 and all(0.6 < row.near < 1 for row in found), found


def test_versions_without_a_common_paragraph_are_compared_within_their_rows(spark):
    # Texts made up for the test: 40 lines each, of which none, half and all are common.
    lines = {name: "\n".join(f"line {i}" for i in range(start, start + 40)) for name, start in (("a", 0), ("b", 20), ("c", 90))}
    rows = spark.createDataFrame([(k, lines["a"], lines[k]) for k in "abc"], "id string, text string, other string")
    found = versions.compare_versions(rows, ["id"], "text", {"other": "near"})
    assert {r["id"]: r["near"] for r in found.collect()} == {"a": 1.0, "b": 0.5, "c": 0.0}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    pairs = rows.select("id", versions.digests(F.col("text")).alias("x"), versions.digests(F.col("other")).alias("y"))
    assert {r[0]: r[1] for r in pairs.select("id", versions.count_differing("x", "y")).collect()} == {"a": 0, "b": 40, "c": 80}
