"""Corpus operators against plain versions, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revlens.llm import (decontamination, exact_dedup, gru, language_id, language_model, mixing, near_dedup, page_text,
                         personal_data, token_counts, toxicity)
from revlens.llm.words import Words

DOCUMENTS = "doc_id long, text string, lang string, source string, size int, kept string, score string"


def documents(spark, texts, first=0):
    """Texts with columns whose names clash with those that operators add."""
    rows = [(first + i, t, "en", f"s{i % 3}" if i % 4 else None, 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def sentences(seed: int, count: int, words: int = 40) -> list[str]:
    pick = random.Random(seed)
    names = ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(400)]
    return [" ".join(pick.choice(names) for _ in range(words)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_texts():
    return [None, "", " \n\t ", "One", "one", "ONE ", "Ünï çødé 漢字 text", "a" * 70_000, "word " * 30_000,
            *sentences(1, 6), *sentences(1, 2)]


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_words_and_hashes():
    texts = ["a  bc\x0bd", None, "", "bc abcdefghijk", "\xa0x bc"]
    words = Words(pa.array(texts))
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert [words.word(i) for i in range(len(words))] == [w for t in plain for w in t]
    assert words.counts().tolist() == [len(t) for t in plain]
    assert len(set(words.hashes().tolist())) == len({w for t in plain for w in t})


def test_mix_reaches_targets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("w " * 5).alias("text"),
                                    F.when(F.col("id") < 4000, "big").when(F.col("id") < 5900, "mid").alias("source"))
    out = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    found = {r[0]: r[1:] for r in out.groupBy("source").agg(
        F.max("target"), F.sum("taken"), F.max("copies"), F.max("source_size")).collect()}
    # Weights 5, 2, 1; the null source is full at three times its 500 words, and the others share the rest.
    assert found[None][:3] == (1500.0, 1500, 3)
    assert found["big"][0] == pytest.approx(28500 * 5 / 7)
    for target, taken, copies, size in found.values():
        assert abs(taken - target) <= 5 and copies <= 3


def test_mix_of_odd_rows(spark, odd_texts):
    docs = documents(spark, odd_texts)
    out = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    sizes = by_id(out, "size", "copies")
    assert len(sizes) == len(odd_texts) and sizes[0][0] == sizes[1][0] == 0 and sizes[8][0] == 30_000
    assert mixing.mix_sources(docs.limit(0), mixing.word_count(F.col("text"))).count() == 0


@pytest.mark.parametrize("bits", [64, 1])
def test_exact_duplicates_match_plain_grouping(spark, odd_texts, bits):
    """One-bit fingerprints clash for most chunks; verification must still tell all texts apart."""
    found = by_id(exact_dedup.exact_duplicates(documents(spark, odd_texts), fingerprint_bits=bits),
                  "keep_id", "group_size", "kept", "text_sha256")
    low = [(t or "").translate({i: i + 32 for i in range(65, 91)}) for t in odd_texts]
    for i, t in enumerate(low):
        same = [k for k, other in enumerate(low) if other == t]
        assert found[i] == (max(same), len(same), i == max(same), hashlib.sha256(t.encode()).hexdigest())


def test_dropping_duplicates_keeps_one_row_of_repeated_rows(spark):
    docs = documents(spark, ["same", "Same", "other"])
    docs = docs.unionByName(docs.where("doc_id = 1"))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def similar_groups(texts, width, percent=80):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize("group_rows", [4096, 20])
def test_near_duplicates_match_all_pairs(spark, odd_texts, group_rows):
    """Edited copies on both sides of the limit; small groups also exercise the split of large ones."""
    pick, texts = random.Random(3), list(odd_texts)
    for text in sentences(5, 3, 120):
        for edits in range(40):
            words = text.split()
            for _ in range(edits % 8):
                words[pick.randrange(len(words))] = f"new{pick.random()}"
            texts.append(" ".join(words))
    found = by_id(near_dedup.near_duplicates(documents(spark, texts), width=4, group_rows=group_rows),
                  "n_shingles", "component_id")
    assert found == similar_groups(texts, 4)


@pytest.mark.parametrize("bounds", [{"group_rows": 50}, {"group_bytes": 50 * 864}])
def test_large_families_with_few_links_are_compared_in_bounded_groups(spark, bounds):
    """Forms: 70 of 100 shingles are the same in all, so that hardly any two are linked."""
    pick = np.random.default_rng(2)
    form, sets = pick.integers(1, 1 << 60, 70, np.uint64), []
    for i in range(600):
        own = pick.integers(1, 1 << 60, 30, np.uint64)
        if i % 10 == 9:
            own[:22] = np.setdiff1d(np.frombuffer(sets[i - pick.integers(1, 9)], np.uint64), form)[:22]
        sets.append(np.sort(np.concatenate((form, own))).tobytes())

    def links(data, similarity):
        assert len(data) <= 200
        return near_dedup.set_links(data, similarity)

    members = spark.createDataFrame([(7, i, bytearray(s)) for i, s in enumerate(sets)], "group long, id long, data binary")
    found = {r.node: r.component for r in near_dedup.linked(members, links, 0.8, disjoint=True, **bounds).collect()}
    labels = near_dedup.set_links(sets, 0.8).tolist()
    assert len(set(labels)) == 540
    assert [found.get(i, i) for i in range(600)] == [labels.index(label) for label in labels]


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_prefix_token_counts_equal_encoding_each_prefix(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "It's  don't-stop, 42 <|endoftext|> x", "Ünï çødé 漢字 é \xa0 z", "a" * 3000]
    rows = token_counts.prefix_token_counts(documents(spark, texts), path).collect()

    def size(text):
        return len(whole.encode(text, add_special_tokens=False))

    for row, text in zip(sorted(rows, key=lambda r: r.doc_id), texts, strict=True):
        ends = [m.end() for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")]
        assert row.prefix_tokens == [size(text[:end]) for end in ends]
    for cut in range(len(texts[2]) + 1):
        counts = next(r.prefix_tokens for r in rows if r.doc_id == 2)
        assert token_counts.tokens_at_cut(path, texts[2], counts, cut) == size(texts[2][:cut])


def test_languages_of_mixed_text(spark):
    one = ["the cat and the dog went with that other thing " * 3] * 5
    two = ["der hund und die katze sind nicht auf dem tisch " * 3] * 5
    rows = [(i, t, "en" if t in one else "de") for i, t in enumerate(one + two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs)
    mixed = one[0] + two[0] + two[0]
    found = by_id(language_id.identify_languages(documents(spark, [mixed, None, "12 %", "", "Thing"]), model),
                  "lang_pred", "score", "lang_spans")
    assert found[0][0] == "de" and found[0][1] == pytest.approx(2 / 3, abs=0.03)
    assert [s.lang for s in found[0][2]] == ["en", "de"] and found[0][2][1].end == len(mixed.rstrip())
    assert found[1] == found[2] == found[3] == ("und", 0.0, [])
    assert by_id(language_id.identify_languages(documents(spark, ["word"]), {}), "lang_pred")[0] == ("und",)


def test_best_path_equals_trying_all_paths():
    import itertools

    random_scores = np.random.default_rng(2).standard_normal((6, 3)) * 3
    path = language_id.best_path(random_scores, np.array([0, 6]), 2.0)

    def total(states):
        return sum(random_scores[t, s] for t, s in enumerate(states)) - 2 * sum(a != b for a, b in zip(states, states[1:]))

    assert tuple(path) == max(itertools.product(range(3), repeat=6), key=total)


def test_rule_spans_equal_plain_patterns():
    """Addresses and numbers made up for this test."""
    text = ("me@mail.example.com, a@b c@d.e@f.gh 1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111 1111 1111, +1 (782) 555-7259 "
            "+12 @x.yz 4111111111111112 0001.2.3.004 " + "9" * 6000)
    checks = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
              "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
              "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15)}
    found = personal_data.rule_spans(text)
    for kind, (pattern, right) in checks.items():
        assert [s[1:] for s in found if s[0] == kind] == [m.span() for m in re.finditer(pattern, text) if right(m[0])]
    assert [text[a:b] for kind, a, b in found if kind == "card"] == ["4111 1111 1111 1111"]


def test_personal_data_of_odd_rows(spark, odd_texts):
    """The credential and the address are made up for this test."""
    texts = [*odd_texts, "mail x@y.zz now", *[f"login password={i}f3a9c2b7d1e8" for i in range(5)]]
    found = by_id(personal_data.personal_data(documents(spark, texts)), "n_email", "spans")
    assert all(found[i] == (0, "") for i in range(len(odd_texts)))
    assert found[len(odd_texts)] == (1, "email:5:11")
    assert found[len(texts) - 1][1].startswith("credential:15:")


def test_credentials_of_any_length(spark):
    """All names and credentials are made up for this test."""
    token = "".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(8))[:450]
    texts = [f"session token={token} end", f"aws_secret_access_key = {token[:40]} end",
             f"see http://site.example/{'a/' * 150}?token={token[:30]} end", f"{'very_' * 30}long_password: {token[:30]}"]
    values = [token, token[:40], token[:30], token[:30]]
    found = by_id(personal_data.personal_data(documents(spark, texts * 5)), "spans")
    for i, (text, value) in enumerate(zip(texts * 5, values * 5, strict=True)):
        begin = text.index(value)
        assert f"credential:{begin}:{begin + len(value)}" in found[i][0].split(",")


def test_credential_search_takes_linear_time():
    for text in ("a_" * 500_000, "ab:" * 300_000, "token:" * 150_000, "ab = " * 200_000):
        assert len(personal_data.candidate_spans(text, [])) == 0


def test_toxic_spans_from_document_labels(spark):
    """The insults are invented words."""
    texts = [t if i % 4 else f"{t} grumfler blorkish {t}" for i, t in enumerate(sentences(7, 240, 15))]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    found = by_id(toxicity.score_toxicity(docs, model), "score", "toxic_spans")
    assert all((found[i][0] >= 0.5) == (i % 4 == 0) for i in range(200, 240))
    start, end = found[200][1][0]
    assert texts[200][start:end] == "grumfler blorkish"
    unknown = toxicity.learn_toxicity(docs.limit(0), labels)
    assert len(by_id(toxicity.score_toxicity(docs, unknown), "score")) == 240
    none = toxicity.learn_toxicity(docs, labels.limit(0))
    assert len(by_id(toxicity.score_toxicity(documents(spark, [None, "", "x"]), none), "score")) == 3


def test_transitions_are_found_again_from_distant_tokens():
    pick, one = np.random.default_rng(1), np.array([[0.9, 0.1], [0.3, 0.7]])
    states = [0]
    for chance in pick.random(200_000):
        states.append(int(chance < one[states[-1], 1]))
    at = np.cumsum(pick.integers(1, 5, 70_000))
    at = at[at < len(states)]
    known = np.array(states)[at]
    steps = toxicity.learned_steps(known[:-1], known[1:], np.diff(at))
    assert np.allclose(steps[1], one, atol=0.02) and np.allclose(steps[3], steps[1] @ steps[2])
    none = np.zeros(0, int)
    assert toxicity.learned_steps(none, none, none, 998)[1, 0] == pytest.approx([0.999, 0.001])


def test_marginals_equal_summing_over_all_paths():
    import itertools

    odds, gaps = np.array([1.0, -0.5, 2.0, 0.3]), np.array([3, 1, 2, 1])
    one = np.array([[0.9, 0.1], [0.4, 0.6]])
    steps = np.stack([np.linalg.matrix_power(one, g) for g in range(4)])
    weight = np.zeros((4, 2))
    for states in itertools.product((0, 1), repeat=4):
        p = np.prod([1 / (1 + np.exp(-o if s else o)) for o, s in zip(odds, states, strict=True)])
        for t, s in enumerate(states):
            p *= steps[gaps[t], states[t - 1] if t else 0, s]
        for t, s in enumerate(states):
            weight[t, s] += p
    found = toxicity.marginals(odds, gaps, np.array([0, 4]), steps)
    assert found == pytest.approx(weight[:, 1] / weight.sum(1))


def test_leaks_copies_paraphrases_and_clean_texts(spark, odd_texts):
    passages, clean = sentences(11, 8, 24), sentences(12, 30, 200)
    words = passages[1].split()
    reworded = " ".join(f"other{i}" if i in (1, 4, 7, 9, 12, 15) else w for i, w in enumerate(words))
    no_answer = " ".join(f"other{i}" if i in (1, 4, 7, 9, 12, 22) else w for i, w in enumerate(words))
    texts = [*odd_texts[:9], *clean, f"{clean[0]} {passages[0].upper()} {clean[1]}", f"{clean[2]} {reworded}", no_answer]
    bench = spark.createDataFrame([*enumerate(passages), (98, None), (99, "")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(len(texts) - 3, 0), (len(texts) - 2, 1)}
    assert decontamination.find_leaks(documents(spark, texts), bench.limit(0)).count() == 0


def test_leaks_of_long_passages(spark):
    """Passages of 65 to 1,000 words, copied to places that fit no window's start, and one reworded."""
    sizes = [65, 100, 150, 300, 1000]
    passages = [sentences(20 + size, 1, size)[0] for size in sizes]
    clean = sentences(13, 12, 211)
    reworded = " ".join(f"other{i}" if i % 3 == 0 and i < 220 else w for i, w in enumerate(passages[3].split()))
    texts = [f"{' '.join(clean[i].split()[:17 * i + 5])} {p} {clean[i + 1]}" for i, p in enumerate([*passages, reworded])]
    bench = spark.createDataFrame([*enumerate(passages), *enumerate(sentences(14, 20, 30), 10)], "item_id long, text string")
    found = by_id(decontamination.find_leaks(documents(spark, [*texts, *clean]), bench), "item_id", "matched")
    assert {i: item for i, (item, _) in found.items()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 3}
    assert all(found[i][1] == 1 for i in range(5))


def test_common_subsequence_equals_the_table_method():
    pick = random.Random(4)
    for _ in range(50):
        a, b = [[pick.randrange(5) for _ in range(pick.randrange(12))] for _ in range(2)]
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_subsequence(a, b) == table[-1][-1]


def test_page_text_without_template(spark):
    """Pages made up for this test: the notice is the same on all pages, and known by nothing else."""
    pages = [(i, "http://Host.example/a", f"<html><body><div class=x>Best shop</div><nav>m{i}</nav><div class=y><h1>T{i}</h1>"
              f"<p>One &amp;\n <b>two</b> {i}<p>three{i}</div><div class='comment-list'>c{i}</div><script>'</p>'</script>")
             for i in range(6)]
    rows = spark.createDataFrame([*pages, (6, None, None), (7, "x", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(rows).collect()}
    assert found == {**{i: f"T{i}\nOne & two {i}\nthree{i}" for i in range(6)}, 6: "", 7: ""}


@pytest.mark.parametrize("body, holder", [("single-post has-sidebar", "x"), ("x", "no-sidebar"), ("x", "with-header-image"),
                                          ("x", "post comments-open")])
def test_page_text_under_class_names_of_layouts(body, holder):
    """Pages made up for this test, with menus, side texts and a long discussion that vary."""
    def html(i):
        return (f"<body class='{body}'><div class=menu>m{i}</div><div class='{holder}'><h1>Title {i}</h1><p>{f'story{i} ' * 30}</p>"
                f"<div class=sidebar>Other {i}</div></div><div class=comments>{f'reply{i} ' * 90}</div></body>")

    pages = [page_text.PageTree(html(i)) for i in range(4)]
    wrapper = page_text.as_wrapper(pages[0].root, pages[0].blocks)
    for page in pages[1:]:
        wrapper = page_text.merge(wrapper, page_text.as_wrapper(page.root, page.blocks))
    for i, page in enumerate(pages):
        assert page_text.main_text(page, page_text.constants(wrapper)) == f"Title {i}\n{f'story{i} ' * 30}".strip()


def test_network_slopes_equal_differences():
    pick = np.random.default_rng(0)
    counts = np.append(pick.integers(1, 50, 100), [30, 5]).astype(float)
    flat = gru.Network(counts).flat
    flat = flat + pick.standard_normal(len(flat)).astype(np.float32) * 0.1
    texts = pick.integers(0, 102, (3, 9))
    texts[0, 6:] = -1
    start = np.zeros((3, gru.STATE), np.float32)
    slopes = gru.Network(counts, np.zeros_like(flat))
    gru.Network(counts, flat).slopes(texts[:, :8], texts[:, 1:], start, slopes)

    def total(weights):
        network, state, out = gru.Network(counts, weights), start, 0.0
        for t in range(8):
            state = network.step(np.maximum(texts[:, t], 0), state)[0]
            real = texts[:, t + 1] >= 0
            out += network.outputs(state[real], texts[real, t + 1])[0].astype(float).sum()
        return out

    for at in np.argsort(-np.abs(slopes.flat))[:200:20]:
        step = np.zeros_like(flat)
        step[at] = 0.01
        assert slopes.flat[at] == pytest.approx((total(flat + step) - total(flat - step)) / 0.02, rel=0.05, abs=0.02)


def test_network_trains_on_every_token_of_whole_texts(monkeypatch):
    pick = np.random.default_rng(2)
    lengths = [1, 700, 16, 17, 33, *pick.integers(1, 90, 20)]
    first = np.cumsum([0, *lengths])
    tokens = np.arange(first[-1]) % 100
    tokens[first[1:] - 1] = 101
    windows, slopes = [], gru.Network.slopes

    def watched(self, before, after, state, grad):
        windows.append((before[after >= 0], after[after >= 0], (before[:, 0] == 101) == ~state.any(1)))
        return slopes(self, before, after, state, grad)

    monkeypatch.setattr(gru.Network, "slopes", watched)
    gru.Network(np.ones(102)).train(tokens, first, batch=4)
    before, after, starts = (np.concatenate(x) for x in zip(*windows, strict=True))
    pairs = sorted(zip(np.append(101, tokens[:-1]).tolist(), tokens.tolist(), strict=True))
    assert sorted(zip(before.tolist(), after.tolist(), strict=True)) == pairs
    assert starts.all()  # the state is carried on, and is new only where a text begins


def test_likelihoods_of_odd_rows(spark, odd_texts):
    docs = documents(spark, odd_texts)
    docs = docs.unionByName(docs.where("doc_id = 3"))
    found = language_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    assert len(found) == len(odd_texts) + 1
    assert {r.doc_id: r.n_tokens for r in found}[8] == 30_001
    assert all(r.score < 0 and r.base_score < 0 for r in found)
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0
