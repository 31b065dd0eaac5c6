"""Text operators against plain Python on small made-up texts, with null, empty, repeated and long ones."""

import pickle
import re
import time
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from postmood.llm import decontaminate, html_text, jaccard_join, language_id, line_dedup, mixing, pseudonyms, simhash, token_counts, toxicity
from postmood.llm.components import components
from postmood.llm.jaccard_join import similar_groups
from postmood.llm.staging import staged

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
RANDOM = np.random.default_rng(7)


def prose(n, words=400):
    return " ".join(f"w{i}" for i in RANDOM.integers(0, words, n))


@pytest.fixture(scope="module")
def texts():
    base = prose(150)
    words = base.split()
    copies = [" ".join([*words[:i], f"new{i}", *words[i + 1:]]) for i in range(1, 60)]
    copies += [" ".join(f"x{j}" if j in RANDOM.integers(0, 150, k) else w for j, w in enumerate(words)) for k in range(1, 30)]
    passage = prose(40)
    mixed = [f"{prose(60)} {passage} {prose(60)}" for _ in range(40)]
    odd = [None, "", " \n\t", "One", "one", "a b c", base, base.upper(), "é " * 9, prose(5000), "-" * 3000]
    return [*odd, *copies, *mixed, base]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like those that the operators make.
    rows = [(i, t, 1, "c", 0, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, codes string, count int, key string")


def empty(docs):
    return docs.where("doc_id < 0")


def assert_groups_equal_brute_force(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) * 100 >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = similar_groups(docs, width=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    return group


def test_similar_groups_equal_brute_force(docs, texts):
    assert_groups_equal_brute_force(docs, texts)
    assert similar_groups(empty(docs)).count() == 0


def test_similar_texts_at_every_distance_from_a_pivot(spark):
    # All share a passage, of which they keep more or less; each has a copy with a few words changed.
    passage, texts = prose(160).split(), []
    for k in range(60):
        words = passage[:160 - 2 * k] + prose(10 + 3 * k).split()
        texts.append(" ".join(words))
        for i in RANDOM.integers(0, len(words), 1 + k % 3):
            words[i] = f"changed{i}"
        texts.append(" ".join(words))
    group = assert_groups_equal_brute_force(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)
    assert 20 < len(set(group.values())) < 100


def test_texts_of_shared_passages_are_compared_without_pivots(spark, monkeypatch):
    # Each passage is in about 40 texts, which have little else in common; every tenth text has a copy with a word changed.
    passages, texts, steps, order = [" ".join(f"p{i}w{j}" for j in range(25)) for i in range(60)], [], [], np.random.default_rng(3)
    for k in range(200):
        texts.append(" ".join(passages[i] for i in order.permutation(60)[:12]))
        if k % 10 == 0:
            texts.append(texts[-1].replace(" ", f" changed{k} ", 1))
    monkeypatch.setattr(jaccard_join, "staged", lambda df, name: steps.append(name) or staged(df, name))
    group = assert_groups_equal_brute_force(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)
    assert len(set(group.values())) == 200
    assert "difference_posts" not in steps


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_benchmark_hits_equal_brute_force(spark, docs, texts, block_chars):
    items = [("a", texts[-2][400:700]), ("b", "A, b: C!"), ("c", None), ("d", "..."), (None, texts[7][:90]), ("a", texts[-2][400:700])]
    found = decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"), "count", block_chars=block_chars)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(13, len(w)) + 1 if w else 0):
            windows[tuple(w[i:i + 13])].add(item)
    for row in found.select("doc_id", "count.*").collect():
        w, hit, own = words(texts[row["doc_id"]]), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    own |= windows[tuple(w[i:i + n])] - {None}
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(own))
        assert row["clean"] is None or len(words(row["clean"])) == len(w) - len(hit)


@pytest.mark.parametrize("uncommon", [2, 16])
def test_texts_with_copies_alone_are_not_compared(spark, monkeypatch, uncommon):
    # Thirty texts with equal copies only, and groups of two to five similar ones with copies too.
    texts, compared = [prose(80, 10**6) for _ in range(30)], {}
    for k in range(12):
        base = prose(80, 10**6)
        texts += [base.replace(" ", f" changed{k}x{i} ", 1) for i in range(2 + k % 4)]
    monkeypatch.setattr(jaccard_join, "UNCOMMON", uncommon)

    def counted(df, name):
        found = staged(df, name)
        compared[name] = found.count()
        return found

    monkeypatch.setattr(jaccard_join, "staged", counted)
    group = assert_groups_equal_brute_force(spark.createDataFrame(list(enumerate(texts * 3)), "doc_id long, text string"), texts * 3)
    assert len(set(group.values())) == 42
    assert compared["shingle_sets"] == len(texts) - 30


def test_benchmark_windows_take_little_memory():
    items = [(str(i), prose(1000, 10**6)) for i in range(300)]
    windows = decontaminate.Windows(items, 13)
    assert len(pickle.dumps(windows)) < 45 * 300_000 + 2_000_000
    text = items[7][1].split()
    assert decontaminate.scan(pa.array([" ".join(text[5:40]), " ".join(text[:12])]), windows, []).to_pylist()[0]["items"] == ["7"]


@pytest.mark.parametrize("filter_keys", [10**6, 0])
def test_repeated_lines_and_reversal(spark, filter_keys):
    rows = ["Menu \nown 1\n\nown 1", "menu\nown 2", "\tMENU\nown 3\nmenu", None, "", "own 4\r"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "flags int, text string")
    counts = line_dedup.line_counts(docs)

    def kept(counts):
        flagged = line_dedup.flag_repeated_lines(docs, counts, "marks", min_docs=3, filter_keys=filter_keys)
        return {r[0]: r[1] for r in flagged.select("flags", line_dedup.without_flagged(F.col("text"), F.col("marks"))).collect()}

    assert kept(counts) == {0: "own 1\n\nown 1", 1: "own 2", 2: "own 3", 3: None, 4: "", 5: "own 4\r"}
    fewer = line_dedup.add_documents(line_dedup.remove_documents(counts, docs.where("flags = 1")), docs.where("flags > 90"))
    assert kept(fewer)[0] == rows[0]
    filters = line_dedup.build_filters(counts, 3, 2)
    after = line_dedup.update_filters(filters, counts, fewer, 3, 2).collect()
    assert not any(any(r["table"]) for r in after)


@pytest.mark.parametrize("filter_keys", [10**6, 0])
def test_repeated_lines_equal_a_plain_count(spark, filter_keys):
    some = ["", " ", "One", " one\t", "é", "É", "a b", "a  b", *(f"line {i}" for i in range(40))]
    rows = [[some[k] for k in RANDOM.integers(0, len(some), RANDOM.integers(1, 12))] for _ in range(150)]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    shared = Counter(k for own in rows for k in set(map(key, own)) if k)
    docs = spark.createDataFrame([(i, "\n".join(own)) for i, own in enumerate(rows)], "id int, text string")
    flagged = line_dedup.flag_repeated_lines(docs, line_dedup.line_counts(docs), "marks", min_docs=20, filter_keys=filter_keys)
    expected = [[shared[key(line)] >= 20 for line in own] for own in rows]
    assert {r["id"]: r["marks"] for r in flagged.collect()} == dict(enumerate(expected))
    assert any(map(any, expected)) and not all(map(all, expected))


def test_many_repeated_lines_are_tested_in_their_shards(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 8)
    built, build = [], line_dedup.build_filters
    monkeypatch.setattr(line_dedup, "build_filters", lambda *given: built.append(given) or build(*given))
    docs = spark.createDataFrame([(i, f"all\n\nten {i % 50}\nown {i}") for i in range(500)], "id int, text string")
    flagged = line_dedup.flag_repeated_lines(docs, line_dedup.line_counts(docs), "marks", filter_keys=0).collect()
    assert len(built) == 1 and len(flagged) == 500
    assert all(r["marks"] == [True, False, True, False] for r in flagged)


def test_cuckoo_filter_insertion_and_deletion():
    digests = RANDOM.integers(0, 2**63, (3000, 2), dtype=np.uint64)
    made = line_dedup.CuckooFilter.of_size(3000)
    assert made.insert(digests) and made.contains(digests).all()
    made.delete(digests[:1500])
    assert made.contains(digests[1500:]).all() and made.contains(digests[:1500]).sum() <= 1


def test_sainte_lague_equals_seat_by_seat(spark):
    votes = {"a": 5300, "b": 2400, "c": 2300, "d": 0, "e": 17}
    parties = spark.createDataFrame([(k, v, 51) for k, v in votes.items()], "party string, votes long, seats int")
    won = dict.fromkeys(votes, 0)
    for _ in range(51):
        won[max(votes, key=lambda p: votes[p] / (2 * won[p] + 1))] += 1
    assert {r["party"]: r["won"] for r in mixing.apportion(parties, [], ["party"], "votes", "seats").collect()} == won


def test_mixture(spark):
    rows = [(i, "w " * (1 + i % 90), None if i % 7 == 0 else "ABC"[i % 3]) for i in range(900)] + [(900, None, "A"), (901, "", "Z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, [5, 2, 1], 1.5).toPandas()
    assert len(found) == 902 and (found["taken"] <= 2 * found["size"]).all()
    for _, own in found.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 2 * mixing.BLOCK_WORDS
        assert own["target"].iloc[0] <= 2 * own["size"].sum()
    assert abs(found.groupby("source", dropna=False)["target"].first().sum() - 1.5 * found["size"].sum()) < 1
    again = mixing.mix_sources(docs.repartition(5), [5, 2, 1], 1.5).toPandas()
    assert dict(zip(found["doc_id"], found["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    assert mixing.mix_sources(empty(docs), [5, 2, 1], 1.5).count() == 0


def test_fingerprints_and_radius_search(spark, docs, texts):
    found = {r["doc_id"]: r["bits"] for r in simhash.fingerprints(docs, ["doc_id"]).collect()}
    assert len(found) == len(texts) and found[0] == found[1] and found[6] == found[len(texts) - 1]
    values = [int(x) for x in RANDOM.integers(-2**63, 2**63 - 1, 60)]
    values += [v ^ int(sum(1 << int(b) for b in RANDOM.choice(63, k, replace=False))) for v in values for k in (1, 3, 4)]
    table = spark.createDataFrame([(v,) for v in [*values, None]], "bits long")
    near = {(r["query"], r["found"]): r["distance"] for r in simhash.within_radius(table, table, 3).collect()}
    apart = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    assert near == {(a, b): apart(a, b) for a in set(values) for b in set(values) if apart(a, b) <= 3}


def test_fingerprints_equal_a_plain_vote(spark, docs, texts):
    def plain(text):
        words = re.split(r"[\x20\x09-\x0D]+", (text or "").lower().strip(" \t\n\x0b\x0c\r"))
        votes = [0] * 64
        for i in range(max(1, len(words) - 4)):
            term = 42
            for word in words[i:i + 5]:
                term = xxhash.xxh64_intdigest(word.encode(), seed=term)
            votes = [v + (1 if term >> b & 1 else -1) for b, v in enumerate(votes)]
        return f"{sum(1 << b for b, v in enumerate(votes) if v > 0):016x}"

    found = simhash.fingerprints(docs, ["doc_id"]).select("doc_id", simhash.as_hex(F.col("bits"))).collect()
    assert dict(map(tuple, found)) == {i: plain(t) for i, t in enumerate(texts)}


def test_pseudonyms_keep_format_and_links(spark):
    # Personal values made up for the test.
    text = "Pay 4111 1111 1111 1111, or 4111-1111-1111-1111. Bob.7@mail.example.com from 10.20.30.40 on 2024-02-29; +1 (212) 555-0187; v1.2.3.4.5; 4111111111111112"
    rows = spark.createDataFrame([(text,), (None,), ("",), ("no value",)], "text string")
    one, null, blank, plain = rows.select(pseudonyms.pseudonymised(F.col("text"), "made-up key").alias("new")).select("new.*").collect()
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[0-9]+", "9", t))
    assert shape(one["text"].lower()) == shape(text.lower()) and one["changed"] == 6
    cards = re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", one["text"])
    assert cards[0].replace(" ", "") == cards[1].replace("-", "") != "4111111111111111"
    assert "4111111111111112" in one["text"] and "v1.2.3.4.5" in one["text"]
    assert (null["text"], blank["text"], plain["text"]) == (None, "", "no value")


def test_cards_beside_other_numbers(spark):
    # Card numbers made up for the test.
    docs = spark.createDataFrame([("4111111111111111",), ("12 4111111111111111.",), ("2023 4111 1111 1111 1111 77",)], "text string")
    found = [r["new"]["text"] for r in docs.select(pseudonyms.pseudonymised(F.col("text"), "made-up key").alias("new")).collect()]
    assert found[0] != "4111111111111111" and found[1] == f"12 {found[0]}."
    assert found[2].replace(" ", "") == f"2023{found[0]}77"


def test_cards_phones_and_dates_in_every_form(spark):
    # Personal values made up for the test.
    card = "4111111111111111"
    values = [card, "4111 1111 1111 1111", "3782 822463 10005", "+1 555 123 4567", "555 123 4567", "+49 30 1234567", "+33 6 12 34 56 78",
              "31/01/2024", "01/31/2024", "5/7/2024", "2024-01-31"]
    texts = [f"{before}{v}{after}" for v in values for before, after in (("", ""), ("12 ", "."), ("see 2023 ", " 77 of"))] + ["at 2024-01-31T10:00"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r["id"]: r["new"] for r in docs.select("id", pseudonyms.pseudonymised(F.col("text"), "made-up key").alias("new")).collect()}
    assert [t for i, t in enumerate(texts) if found[i]["changed"] != 1] == []
    new = [found[i]["text"] for i in range(len(texts))]
    # Where a number with free grouping ends, only the text after it could tell.
    for i in range(0, 21, 3):
        assert new[i + 1] == f"12 {new[i]}." and (i in (15, 18) or new[i + 2] == f"see 2023 {new[i]} 77 of")
    assert new[3].replace(" ", "") == new[0] and new[-1] == f"at {new[30]}T10:00"
    assert int(new[24][3:5]) > 12 and new[9].startswith("+1 ") and new[15].startswith("+49 ")


def test_permutation_is_one_to_one(spark):
    digits = F.array(*[F.struct((F.floor(F.col("id") / 10**i) % 10).alias("v"), F.lit(10).cast("long").alias("r")) for i in range(3)])
    assert spark.range(1000).select(pseudonyms.permuted(digits, "made-up key").alias("p")).distinct().count() == 1000


def test_languages(spark):
    rows = [("aa", "the cat and the dog"), ("bb", "der hund und die katze"), (None, "x"), ("aa", None)]
    profiles = language_id.language_profiles(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([(1, "The dog, the cat"), (2, "Die Katze"), (3, None), (4, "12 !"), (5, ""), (6, "😀 🎉🎉")], "id int, text string")
    found = {r["id"]: r["p"] for r in asked.select("id", language_id.language_of(F.col("text"), profiles).alias("p")).collect()}
    assert set(language_id.ngrams("𐐨😀")[0]) == set(language_id.ngrams("𐐨")[0])
    assert [found[i]["lang"] for i in range(1, 7)] == ["aa", "bb", "und", "und", "und", "und"] and all(0 <= p["score"] <= 1 for p in found.values())


def test_ngrams_of_a_text_cut_anywhere(monkeypatch):
    text = "Ein Satz,  zwei é ж!! " * 3 + "x"
    whole = dict(zip(*map(list, language_id.ngrams(text))))
    for size in range(1, 12):
        monkeypatch.setattr(language_id, "SLICE", size)
        assert dict(zip(*map(list, language_id.ngrams(text)))) == whole


def test_languages_equal_plain_out_of_place_distances(spark):
    def profile(texts):
        found = Counter()
        for word in "".join(c if c.isalpha() else " " for c in " ".join(texts).lower()).split():
            found.update(g for n in (1, 2, 3) for g in (f" {word} "[i:i + n] for i in range(len(word) + 3 - n)) if g != " ")
        code = lambda gram: sum((1 if c == " " else ord(c)) << 21 * k for k, c in enumerate(reversed(gram)))
        return sorted(found, key=lambda g: (-found[g], code(g)))[:300]

    def words(letters):
        return " ".join("".join(RANDOM.choice(list(letters), RANDOM.integers(1, 7))) for _ in range(80))

    rows = [(lang, words(letters)) for lang, letters in {"aa": "abcdeé", "bb": "cdefgh", "cc": "efghiж"}.items() for _ in range(6)]
    known = {lang: profile([t for own, t in rows if own == lang]) for lang in ("aa", "bb", "cc")}
    asked = [words("abcdefgh"), words("efgi"), "Ab, é!", "c", words("cdef") * 30]
    profiles = language_id.language_profiles(spark.createDataFrame(rows, "lang string, text string"))
    texts = spark.createDataFrame(list(enumerate(asked)), "id int, text string")
    found = {r["id"]: r["p"] for r in texts.select("id", language_id.language_of(F.col("text"), profiles).alias("p")).collect()}
    for i, text in enumerate(asked):
        own = profile([text])
        scores = {lang: 1 - sum(min(300, abs(ranks.index(g) - k)) if g in ranks else 300 for k, g in enumerate(own)) / (300 * len(own)) for lang, ranks in known.items()}
        assert found[i]["lang"] == max(scores, key=scores.get) and found[i]["score"] == pytest.approx(max(scores.values()))


def test_token_counts_equal_word_by_word(tmp_path, spark):
    import base64

    tokens = [bytes([i]) for i in range(256)] + [b"th", b"the", b" the", b"he", b"ere", b"there", b" ", b"\xc3\xa9t"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(dict.fromkeys(reversed(tokens)))))
    words = [b"there", b" the", b"the", b"theere", "été".encode(), b"h", b"t" * 40]
    model = token_counts.Unigrams(read := token_counts.read_ranks(str(path)))
    total = sum(1 / i for i in range(1, len(read) + 1))
    score = {t: -np.log((i + 1) * total) for i, t in enumerate(read)}

    def best(word):
        ends = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ends.append(max(((ends[i][0] + score[word[i:end]], ends[i][1] + 1) for i in range(end) if word[i:end] in score), key=lambda x: x[0]))
        return ends[-1][1]

    assert model.counts(words).tolist() == [best(w) for w in words]
    docs = spark.createDataFrame([("there the",), (None,), ("",)], "text string")
    counts = docs.select(token_counts.token_counts(spark, F.col("text"), str(path)).alias("n")).select("n.*").collect()
    assert [tuple(r) for r in counts] == [(2, best(b"there") + best(b" the")), (0, 0), (0, 0)]


def test_long_tokens_and_words_are_segmented_whole(tmp_path, spark, monkeypatch):
    import base64

    rule = b"-" * 64
    tokens = [rule, "語".encode(), "本語".encode(), *[bytes([i]) for i in range(256)]]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    texts = {rule.decode(): 1, "-" * 640: 10, "語" * 300: 300, "x" + "本語" * 200: 201, "-" * 650: 20}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counted = docs.select("text", token_counts.token_counts(spark, F.col("text"), str(path)).alias("n")).collect()
    assert {r["text"]: r["n"]["n_tokens"] for r in counted} == texts
    model = token_counts.Unigrams(tokens)
    words = [t.encode() for t in texts]
    monkeypatch.setattr(token_counts, "STRETCH", 50)
    assert [model.count_long(w) for w in words] == model.counts(words[:1]).tolist() + list(texts.values())[1:]


def test_toxicity_of_held_out_texts(spark):
    # Insults are made-up words; "grumb" comes with many endings.
    rows = [(i, f"{prose(80)} {'zork' if i % 6 == 0 else f'grumb{i}' if i % 6 == 1 else ''} {prose(20)}", int(i % 6 < 2), int(i % 6 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (1200, None, 0, 0), (1201, "", None, None)], "id int, text string, rude int, harsh int")
    models = toxicity.fit_chain(docs.where("id >= 300"), ["rude", "harsh"])
    found = docs.select("*", toxicity.toxicity(F.col("text"), models).alias("p")).where("id < 300 OR id > 1199").collect()
    assert len(found) == 302
    assert np.mean([(r["p"]["rude"] > 0.5) == bool(r["rude"]) and (r["p"]["harsh"] > 0.5) == bool(r["harsh"]) for r in found]) > 0.97
    assert set(toxicity.fit_chain(docs.where("id < 0"), ["rude"])) == {"rude"}


def test_toxicity_of_long_batches_takes_little_memory():
    slots = np.arange(0, toxicity.SLOTS, toxicity.SLOTS // 400, dtype=np.int32)
    models = {name: toxicity.LinearModel(slots, np.full(len(slots) + i, 0.1), -1.0) for i, name in enumerate(["rude", "harsh"])}
    texts = pa.array([None, *(prose(300, 10**6) for _ in range(4000))])
    tracemalloc.start()
    found = toxicity.probabilities(texts, models)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 75_000_000
    few = toxicity.probabilities(texts.slice(3990), models)
    assert found.shape == (4001, 2) and np.allclose(found[3990:], few) and len(set(found[:, 1])) > 2


def test_main_text():
    tree = html_text.fit_tree(html_text.LABELLED_BLOCKS)
    long = "Many words make up a paragraph of the article that this page is about, and they go on for some time."
    page = f"""<!doctype html><head><title>T</title><script>var a = "</p><p>";</script></head><body><header>Site</header><nav><ul><li><a href=/>Home</a><li>
      <a href=/b>B</a></ul></nav><article><h1>Head &amp; tail</h1><p>{long}<br>More&nbsp;text.<p>No.</p><p class="share">Share this</p></article>
      <div class="cookie-notice">{long}</div><section id=comments><p>{long}</p></section><form>Name <input></form><footer>&copy; x</footer><p tit"""
    assert html_text.main_text(page, tree) == f"Head & tail\n\n{long} More text.\n\nNo."
    bare = f"<div><a href=1>A</a> <a href=2>B</a></div><p>{long}</p><p>{long}</p><div><a href=3>C</a></div>"
    assert html_text.main_text(bare, tree) == f"{long}\n\n{long}"
    assert html_text.main_text(None, tree) == html_text.main_text("", tree) == ""


@pytest.mark.parametrize("element", [
    '<svg class="i"/>', '<math display="block" />', "<button>", "<object data='a'>", "<select>", "<button></button><button>", "<svg><svg/><text>Hidden</text></svg>"])
def test_main_text_after_hidden_elements(element):
    tree = html_text.fit_tree(html_text.LABELLED_BLOCKS)
    long = "Many words make up a paragraph of the article that this page is about, and they go on for some time."
    for rest in ("", "<button>Send</button><svg><path/></svg>"):
        page = f"<body><article><p>{long}</p>{element}<p>{long}</p></article>{rest}</body>"
        assert html_text.main_text(page, tree) == f"{long}\n\n{long}"


def test_main_text_inside_layout_names():
    tree = html_text.fit_tree(html_text.LABELLED_BLOCKS)
    long = "Many words make up a paragraph of the article that this page is about, and they go on for some time."
    for name in ("with-sidebar", "has-banner", "nav-open", "layout sidebar-right"):
        inner = f'<article class="post comments-open"><p>{long}</p></article><aside><article><p>{long}</p></article></aside>'
        comments = f'<section id="comments"><article><p>{long}</p></article></section>'
        for page in (f'<html class="{name}"><body>{inner}{comments}', f'<div class="{name}">{inner}{comments}</div>', f'<div id="{name}"><main><p>{long}</p></main></div>'):
            assert html_text.main_text(page, tree) == long
    assert html_text.main_text(f'<form><article><p>{long}</p></article></form><div class="menu-open"><p>{long}</p></div>', tree) == long


def test_address_with_a_very_long_domain(spark):
    # Addresses made up for the test; a domain has at most 127 parts.
    texts = ["a@" + "b." * 20_000 + "com", "write to someone@mail.example.com"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", pseudonyms.pseudonymised(F.col("text"), "key").alias("new"))
    found = {r.id: r.new.text for r in rows.collect()}
    assert len(found) == 2 and "someone@mail.example.com" not in found[1]


def test_text_of_many_card_numbers(spark):
    # Numbers made up for the test; one in ten has a right check digit.
    numbers = [f"4{i:015d}" for i in range(20_000)]
    text = spark.createDataFrame([(" , ".join(numbers),)], "text string")
    started = time.monotonic()
    new = text.select(pseudonyms.pseudonymised(F.col("text"), "made-up key").alias("new")).first()["new"]
    assert new["found"] == 2000 and len(new["text"].split(" , ")) == len(numbers)
    assert time.monotonic() - started < 60


def test_page_of_many_open_elements():
    tree = html_text.fit_tree(html_text.LABELLED_BLOCKS)
    long = "Many words make up a paragraph of the article that this page is about, and they go on for some time."
    started = time.monotonic()
    assert html_text.main_text("<div>" * 40_000 + "</p>" * 40_000 + f"<article><p>{long}</p></article>", tree) == long
    assert time.monotonic() - started < 20
