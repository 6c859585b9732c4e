"""Each operator against a plain version of what it promises, on small rows with odd ones among them."""

import json
import random
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import bpe, mixing, near_duplicates, quality, secrets, sharding, token_counts, toxicity

DOCS = "doc_id long, text string, source string, component_id string, size int, row int, id int"
WORDS = [a + b for a in ("ba", "do", "mi", "su", "re", "ka") for b in ("lan", "tor", "vi", "pes", "nu", "gol", "x")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "mine", -1, -2, -3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    found = [None, "", " \n\t ", "one", "ONE", "a b c", "a  b\nC", "é" * 3000, prose(rng, 20_000)]
    for _ in range(30):
        base = prose(rng, rng.randint(8, 250)).split()
        found.append(" ".join(base))
        for edits in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            found.append("  ".join(copy).upper())
    return found


def _components(texts, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    return [len(s) for s in sets], root


@pytest.mark.parametrize("block_sets", [near_duplicates.BLOCK_SETS, 2])
def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch, block_sets):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    sizes, roots = _components(texts, 85)
    found = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in found] == [
        (n, root, i == root) for i, (n, root) in enumerate(zip(sizes, roots))]


def test_each_near_copy_is_compared_a_fixed_number_of_times(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 20)
    rng, compared, dealt = random.Random(9), near_duplicates._compared, []
    base = prose(rng, 300).split()
    copies = [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in range(300)]

    def counted(blocks, full, similarity):
        dealt.append(blocks.count())
        return compared(blocks, full, similarity)

    monkeypatch.setattr(near_duplicates, "_compared", counted)
    found = near_duplicates.near_duplicates(documents(spark, copies)).collect()
    assert {r["component_id"] for r in found} == {0}
    assert sum(dealt) < 2 * len(copies)


def _small_tokenizer(rng, letters, merges):
    """A made-up tokenizer file: random merges over a few letters."""
    symbols = bpe.byte_symbols()
    vocab = [*symbols, *[s + bpe.WORD_END for s in symbols]]
    known, pairs = [s for s in vocab if s[0] in letters and len(s.removesuffix(bpe.WORD_END)) == 1], []
    while len(pairs) < merges:
        a, b = rng.choice(known), rng.choice(known)
        if not a.endswith(bpe.WORD_END) and a + b not in vocab:
            pairs.append([a, b])
            vocab.append(a + b)
            known.append(a + b)
    return {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "post_processor": None,
            "decoder": None, "normalizer": {"type": "Lowercase"},
            "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
                {"type": "Split", "pattern": {"Regex": r"[^\s]+"}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
            "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                      "end_of_word_suffix": bpe.WORD_END, "fuse_unk": False, "byte_fallback": False,
                      "vocab": {t: i for i, t in enumerate(vocab)}, "merges": pairs}}


def test_streamed_tokens_equal_those_of_the_whole_word():
    rng = random.Random(8)
    for letters in ("ab", "abc", "abcdef"):
        for _ in range(6):
            spec = json.dumps(_small_tokenizer(rng, letters, 40))
            encoder, whole = bpe.Encoder(spec), Tokenizer.from_str(spec)
            for _ in range(5):
                word = "".join(rng.choice(letters) for _ in range(6 * encoder.lookahead + 4000))
                ids = np.frombuffer(b"".join(encoder.encode(word)), "<u4").tolist()
                assert ids == whole.encode(word).ids


def test_encoding_and_decoding_equal_the_library(spark, texts):
    path = bpe.word_tokenizer_path()
    library = Tokenizer.from_file(path)
    odd = [*texts, "<|endoftext|> It's ΑΣ, naïvé 1234 \x1c 😀"]
    for row in bpe.encode_and_decode(documents(spark, odd), path).collect():
        ids = library.encode(odd[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_byte_level_decoding_joins_characters_cut_between_parts():
    symbols = bpe.byte_symbols()
    decoder = bpe.Decoder(json.dumps({"model": {"vocab": {s: i for i, s in enumerate(symbols)}}, "added_tokens": [],
                                      "decoder": {"type": "ByteLevel"}}))
    parts = [np.array([b], "<u4").tobytes() for b in "né😀".encode()]
    assert "".join(map(decoder.push, parts)) + decoder.finish() == "né😀"
    assert decoder.push(parts[1]) + decoder.finish() == "�"


def test_context_limits_match_single_sums(spark):
    lengths = [0, 0, 3, 3, 5, 1500, 2047, 2048, 9000]
    found = token_counts.context_limits(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert sorted(r["length"] for r in found) == sorted(set(lengths))
    for r in found:
        limit = r["length"]
        assert r["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["lost_tokens"] == sum(max(n - limit, 0) for n in lengths)
        assert r["fitting_documents"] == sum(n <= limit for n in lengths) == round(r["quantile"] * len(lengths))
        assert r["fitting_tokens"] == sum(n for n in lengths if n <= limit)


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    docs = documents(spark, [None, *[prose(rng, rng.randint(0, 60)) for _ in range(600)]])
    sized, _ = mixing.mixing_plan(docs)
    sizes = {r["id"]: (r["source"], r["size"]) for r in sized.collect()}
    mixed = [r["doc_id"] for r in mixing.mix_sources(docs).collect()]
    assert mixing.mix_sources(docs).columns == docs.columns
    assert sorted(mixed) == sorted(r["doc_id"] for r in mixing.mix_sources(docs).collect())
    assert max(map(mixed.count, set(mixed))) <= 2
    whole, taken = {}, {}
    for source, size in sizes.values():
        whole[source] = whole.get(source, 0) + size
    for i in mixed:
        taken[sizes[i][0]] = taken.get(sizes[i][0], 0) + sizes[i][1]
    order = sorted(whole, key=lambda s: (s is None, s or ""))
    weight, target = dict(zip(order, (3, 1, 2, 3))), {}
    left = 1.5 * sum(whole.values())
    while len(target) < len(order):
        free = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        full = {s: 2 * whole[s] for s in free if share[s] > 2 * whole[s]}
        target |= full or share
        left -= sum(full.values())
    for source in order:
        assert abs(taken[source] - target[source]) <= 60


def test_shards_are_even_and_slots_have_no_gap(spark):
    rng = random.Random(3)
    texts = [None, "", *["the same text"] * 700, *[prose(rng, rng.randint(1, 80)) for _ in range(1300)]]
    found = sharding.assign_shards(documents(spark, texts), shards=4).toPandas()
    by_shard = found.groupby("shard")
    assert by_shard["size"].sum().max() < 1.02 * by_shard["size"].sum().mean() and len(by_shard) == 4
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by_shard["slot"])
    for r in found.itertuples():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_secret_spans_by_form_and_by_randomness(spark):
    # All keys here are made up for the test.
    key, access, long_hex = "Zx81kQp0Lm7Rt5Vb2Nc9Wd4Hf6", "AKIA" + "Q7" * 8, "0a1b2c3d4e5f" * 2
    texts = [None, "", f'é api_key = "{key}" and {access}', f"PASSWORD:abc token=abcdef {long_hex}",
             f"see {key} there", "articles/2019/03/some-title-here and getHttpResponseCodeFor2020Requests",
             "secret=token = abcdefgh", "4111111111111111111111"]
    docs = documents(spark, texts)
    found = secrets.find_secrets(docs)
    spans = {r["row"]["doc_id"]: [(secrets.KINDS[s["kind"]], texts[r["row"]["doc_id"]][s["start"]:s["end"]])
                                  for s in r["spans"]] for r in found.collect()}
    assert spans == {0: [], 1: [], 2: [("assign", f'api_key = "{key}'), ("access", access)],
                     3: [("assign", "token=abcdef"), ("hex", long_hex)], 4: [("random", key)], 5: [], 6: [], 7: []}
    clean = {r["id"]: r["t"] for r in found.select(
        F.col("row.doc_id").alias("id"), secrets.redacted(F.col("row.text"), F.col("spans")).alias("t")).collect()}
    assert clean[2] == 'é [SECRET]" and [SECRET]' and clean[4] == "see [SECRET] there" and clean[0] is None


def _random_key(symbols, n):
    rng = random.Random(n)
    return "".join(rng.choice(symbols) for _ in range(n))


def _found_at_random(spark, texts):
    found = secrets.find_secrets(documents(spark, texts)).select("row.text", F.explode("spans").alias("s"))
    return {r["text"][r["s"]["start"]:r["s"]["end"]] for r in found.collect()}


def test_random_keys_of_any_alphabet_are_secrets(spark):
    # Random keys, made up for the test.
    small, capitals, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    keys = [_random_key(symbols, n) for symbols, n in (
        (small + digits, 65), (small + digits, 130), (capitals + digits, 131), (small + "234567", 66),
        (capitals + "234567", 67), (small + capitals + digits, 2000))]
    assert _found_at_random(spark, [f"see {key} there" for key in keys]) == set(keys)


def test_random_letters_alone_are_secrets_but_words_are_not(spark):
    # Random keys, made up for the test.
    small, capitals = string.ascii_lowercase, string.ascii_uppercase
    keys = [_random_key(small + capitals, 24), _random_key(small, 100), _random_key(capitals, 150)]
    words = ["Donaudampfschifffahrtsgesellschaft", "getHttpResponseCodeForRequests", "and/or-some-title-in-a-path",
             "internationalization", "thequickbrownfoxjumpsoverthelazydog" * 3, "z" * 50, "ABSOLUTELY_NO_WARRANTY_GIVEN"]
    assert _found_at_random(spark, [f"see {x} there" for x in keys + words]) == set(keys)


def test_quality_keeps_prose_and_drops_noise(spark):
    rng = random.Random(6)
    good = [prose(rng, rng.randint(20, 90)) for _ in range(300)]
    noise = [" ".join(w + "$$$" for w in prose(rng, 40).split()) for _ in range(50)] + ["same " * 50] * 10
    docs = documents(spark, [*good, *noise, None, ""])
    labelled = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id long")
    kept = {r["doc_id"] for r in quality.resample(docs, labelled).filter("kept").collect()}
    assert kept == {*range(300), 360, 361}
    assert quality.resample(docs, labelled, size=25).filter("kept").count() == 25
    assert quality.resample(docs, labelled.limit(0)).filter("kept").count() == 362


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults: every toxic text holds two of these words.
    rng, insults = random.Random(7), ["grubface", "mudbrain", "sourwit"]
    texts = [prose(rng, 40) + (" " + " ".join(rng.sample(insults, 2)) if i % 8 == 0 else "") for i in range(1200)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(1200)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels, F.col("doc_id") % 3 != 0).collect()
    held_out = [r for r in found if r["doc_id"] % 3 == 0 and r["doc_id"] < 1200]
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in found)
    assert np.mean([r["predicted"] == (r["doc_id"] % 8 == 0) for r in held_out]) > 0.97


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    ids = docs.select("doc_id")
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert bpe.encode_and_decode(docs, bpe.word_tokenizer_path()).count() == 0
    assert token_counts.context_limits(docs.select(F.col("doc_id").alias("length"))).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert sharding.assign_shards(docs).count() == 0
    assert secrets.find_secrets(docs).count() == 0
    assert quality.resample(docs, ids).count() == 0
    assert toxicity.score_toxicity(docs, ids.withColumn("toxic", F.lit(1)), F.lit(True)).count() == 0
