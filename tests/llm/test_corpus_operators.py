"""Corpus operators against brute force, on made-up texts with nulls, empty texts, repeated rows and clashing columns."""

import gzip
import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from placeyard.llm import decontamination, jaccard_join, lm_scoring, mixing, personal_data, quality_rules, queries, secret_scan, substring_dedup, toxicity, warc
from placeyard.session import scratch_path

SCHEMA = "doc_id long, text string, source string, n long, place long, row long, label long, quality int"
NAMES = ["doc_id", "text", "source"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Random words with near and exact copies, a shared passage, odd spaces, nulls and a repeated row."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(5, 120))) for _ in range(60)]
    base = list(rng.choice(vocabulary, 80))
    for i in range(40):
        copy = list(base)
        for at in rng.integers(0, 80, i % 5):
            copy[at] = f"x{i}"
        texts.append(" ".join(copy))
    passage = " ".join(rng.choice(vocabulary, 30))
    texts += [f"{text}\n{passage}\t{text[::-1]}" for text in texts[:10]]
    texts += [None, "", " \n", "one two", "one two three", texts[3].upper(), texts[0], "word " * 3000]
    found = [(i, text, f"s{i % 4}" if i % 7 else None) for i, text in enumerate(texts)]
    return found + [found[1], (None, texts[2], "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, 1, 2, 3, 4, 5) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_components(rows, size, percent):
    sets = {}
    for i, text, _ in rows:
        words = words_of(None if text is None else re.sub("[A-Z]", lambda m: m[0].lower(), text))
        span = min(size, len(words))
        sets[i] = {tuple(words[k : k + span]) for k in range(len(words) - span + 1)} if words else set()
    label = {i: i for i in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if label[a] < label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return sorted(((i, len(sets[i]), label.get(i)) for i, _, _ in rows), key=repr)


@pytest.mark.parametrize("region", [2_000_000, 500])
def test_similar_components(monkeypatch, docs, nothing, rows, region):
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", region)
    got = sorted(map(tuple, jaccard_join.similar_components(docs, 4, 85).collect()), key=repr)
    assert got == brute_components(rows, 4, 85)
    assert jaccard_join.similar_components(nothing).collect() == []


def test_repeated_passages(docs, nothing, rows):
    first = {}
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = words_of(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    expected = []
    for i, text, _ in rows:
        words = words_of(text)
        gone = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] != i:
                gone |= set(range(k, k + 13))
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = map(tuple, substring_dedup.without_repeats(docs).collect())
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert substring_dedup.without_repeats(nothing).collect() == []


def test_mix_meets_targets(docs, nothing, rows):
    plan = mixing.mixing_plan(docs).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    assert {r["source"]: r["source_size"] for r in plan} == dict(sizes)
    target = {r["source"]: r["target"] for r in plan}
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    levels = {round(target[s] / w, 6) for s, w in zip(["s0", "s1", "s2", "s3", None], [1, 2, 3, 1, 2]) if target[s] < 3 * sizes[s]}
    assert len(levels) == 1
    for source in target:
        longest = max(r["size"] for r in plan if r["source"] == source)
        taken = sum(r["size"] * r["copies"] for r in plan if r["source"] == source)
        assert abs(taken - target[source]) <= longest
    assert max(r["copies"] for r in plan) <= 3 and len(plan) == len(rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, mixing.mix(docs).collect()))
    assert mixing.mix(nothing).collect() == []


def brute_repeats(words):
    seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    return len({k + i for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for i in range(8)})


def test_quality_measures(docs, nothing, rows):
    got = {r["doc_id"]: r["verdict"] for r in quality_rules.judged(docs.drop("quality")).withColumnRenamed("quality", "verdict").collect()}
    for i, text, _ in rows:
        words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
        repeats, verdict = brute_repeats(words), got[i]
        assert (verdict["n_words"], verdict["word_chars"]) == (len(words), sum(map(len, words)))
        assert (verdict["n_dup_lines"], verdict["n_repeat_words"]) == (len(lines) - len(set(lines)), repeats)
        assert verdict["base_failed"] == (len(words) < 20 or 100 * repeats > 30 * len(words))
    assert quality_rules.clean(nothing).collect() == []


def test_quality_rules_remove_lines_and_documents(spark):
    prose = "The quick brown fox walked over the hill and sat down to rest beside the old stone wall until noon."
    menu = "Home | About | News | Shop | Help | Login"
    docs = spark.createDataFrame([(1, f"{menu}\n{prose}\n{prose[::-1]}"), (2, "\n".join([menu] * 2 + [prose[:30], menu[::-1]]) + " a b c d")], "doc_id long, text string")
    assert [tuple(r) for r in quality_rules.clean(docs).collect()] == [(1, f"{prose}\n{prose[::-1]}")]


def test_a_notice_fails_short_lines_only(spark):
    article = " ".join(f"word{i}" for i in range(60)) + " explains the privacy policy. All rights reserved."
    docs = spark.createDataFrame([(1, article), (2, f"{article}\nAll rights reserved.")], "doc_id long, text string")
    assert sorted(map(tuple, quality_rules.clean(docs).collect())) == [(1, article), (2, article)]


def test_texts_move_once_where_no_group_is_too_large(spark):
    """Made-up near copies, few enough for one region."""
    texts = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(60)) + f" end{i}") for i in range(5)], "doc_id long, text string")
    sets = texts.mapInArrow(jaccard_join._set_keys(5), "doc_id long, n_shingles long, node long")
    groups = sets.select("node", F.lit(1).cast("long").alias("label"))
    regions = jaccard_join._regions(texts, sets, groups, 5, 80)
    assert regions.count() == 5
    assert regions._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    one, other, third = (" ".join(f"{mark}{i}" for i in range(60)) for mark in "abc")
    rows = [(1, one), (1, one), (2, one + " end"), (2, other), (None, third), (None, third), (5, None), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, one), (2, other), (None, third), (5, None)], key=repr)


def test_long_benchmark_items_are_sent_as_hashes_only(spark, monkeypatch):
    item = " ".join(f"q{i}" for i in range(3000))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {item} on"), (2, item[:9000])], "doc_id long, text string")
    sent = []
    monkeypatch.setattr(decontamination.F, "broadcast", lambda table: sent.append(table) or table)
    assert [tuple(r) for r in decontamination.leaks(docs, items).collect()] == [(1, 1, 1.0)]
    assert [kind for table in sent for _, kind in table.dtypes] == ["bigint", "bigint"]


def test_benchmark_items_are_found_inside_long_documents(spark, docs, nothing):
    item = " ".join(f"q{i}" for i in range(30))
    near = item.replace("q29", "other")
    filler = " ".join(f"z{i}" for i in range(5000))
    texts = [(1, f"{filler} {item.upper()}. {filler}"), (2, filler), (3, f"{near}, {filler}"), (4, None), (5, item[:60]), (1, item)]
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.containment, 3) for r in decontamination.leaks(table, items).collect()}
    assert found == {(1, 7): 1.0, (3, 7): round(25 / 26, 3)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(table, items).collect()) == [2, 4, 5]
    assert decontamination.without_leaks(docs, items.limit(0)).count() == docs.count()
    assert decontamination.leaks(nothing, items).collect() == []


def test_personal_data_plain_and_disguised():
    # Made-up identifiers.
    text = "Ask a.b@mail.example.com or 10.0.0.256, 10.0.0.7; card 4111 1111 1111 1111, call +1 (555) 010-9999."
    plain, spans = personal_data.all_spans(text)
    assert plain == spans
    assert [(kind, text[start:end]) for start, end, kind in plain] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    for hidden, kind in [
        ("jo.doe (at) example dot com", "email"), ("jo at example dot com", "email"), ("jое@example.com", "email"),
        ("jo dot doe at example dot com", "email"), ("jo [dot] doe@example.com", "email"),
        ("192[.]168[.]1[.]20", "ip"), ("192 dot 168 dot 1 dot 20", "ip"), ("192.168.1[.]20", "ip"),
        ("plus one five five five zero one zero nine nine nine nine", "phone"), ("four one one one " + "one " * 11 + "one", "card"),
    ]:
        plain, spans = personal_data.all_spans(f"Write to: {hidden}! Thanks")
        assert set(plain) <= set(spans)
        assert [(k, f"Write to: {hidden}! Thanks"[a:b]) for a, b, k in spans if (a, b, k) not in plain] == [(kind, hidden)]
    prose = "We met at noon. The dot on the map was at one corner, and two or three people came."
    assert personal_data.all_spans(prose) == ([], [])
    assert personal_data.redacted("to a@b.co now", [(3, 9, "email")]) == "to <EMAIL> now"


def test_personal_data_matches_the_stated_patterns(docs, nothing):
    simple = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab1@@..-_% "), 30))
        assert [s[:2] for s in personal_data.plain_spans(text) if s[2] == "email"] == [m.span() for m in simple.finditer(text)]
    assert personal_data.plain_spans("a" * 1_000_000 + " @") == []
    assert {r.base_sha256 for r in personal_data.personal_data(docs).collect()} == {hashlib.sha256(b"").hexdigest()}
    assert personal_data.redact(docs).columns == docs.columns and personal_data.redact(nothing).collect() == []


def test_scores_are_lower_for_text_like_the_target(spark, nothing):
    target = [("the cat sat on the mat",)] * 20
    other = [("zxq vkj qqz xzv jkq",)] * 20
    docs = spark.createDataFrame([(1, "the mat sat on a cat"), (2, "qqz vkj xzv"), (3, None)], "doc_id long, text string")
    tables = [spark.createDataFrame(texts, "text string") for texts in (target, target + other)]
    got = {r.doc_id: r for r in lm_scoring.score(docs, *tables).collect()}
    assert got[1].score < 0 < got[2].score and got[3].n_tokens == 0 and got[3].score is None
    assert lm_scoring.score(docs, nothing, nothing).count() == 3


def test_scores_tell_words_apart_in_any_script_and_any_number_of_blocks(spark, monkeypatch):
    # Georgian words after Latin text that has more than a hundred other characters.
    common = "".join(map(chr, range(0x100, 0x180))) * 9
    texts = ["მთა ზღვა", "ხე ქვა", "მთა ზღვა", "ხე ქვა", common, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    examples = docs.where("doc_id in (0, 2)").select("doc_id")
    whole = {r.doc_id: r for r in lm_scoring.score_by_examples(docs, examples).collect()}
    assert whole[0].score == whole[2].score < 0 < whole[1].score and whole[5].score is None
    # Without the text itself three words and edges are left in the target; "მთა" is one of them and follows the edge once in 1.
    alone = (1 + 5 / 6) / (3 + 5)
    after = [(1 + 5 * alone) / (1 + 5)] * 2
    n_words = len({"მთა", "ზღვა", "ხე", "ქვა", common, "edge"})
    assert n_words == 6 and whole[0].target_loss == pytest.approx(-np.log2(after).mean())
    monkeypatch.setattr(lm_scoring, "BLOCK_CHARS", 200)
    split = {r.doc_id: r for r in lm_scoring.score_by_examples(docs, examples).collect()}
    assert {i: r.score for i, r in split.items()} == pytest.approx({i: r.score for i, r in whole.items()})


def brute_losses(texts, counted, text_id):
    """Mean bits per word of one text under a model of the counted texts other than itself."""
    edged = {i: ["", *words_of((text or "").lower()), ""] for i, text in texts.items()}
    others = [words for i, words in edged.items() if i in counted and i != text_id]
    words = Counter(word for text in others for word in text[1:])
    pairs = Counter(pair for text in others for pair in zip(text, text[1:]))
    vocabulary, losses = {word for text in edged.values() for word in text}, []
    for before, word in list(zip(edged[text_id], edged[text_id][1:]))[:-1]:
        alone = (words[word] + 5 / len(vocabulary)) / (sum(words.values()) + 5)
        losses.append(-np.log2((pairs[before, word] + 5 * alone) / (words[before] + 5)))
    return np.mean(losses) if losses else None


@pytest.mark.parametrize("block_chars", [16_000_000, 900])
def test_scores_equal_models_of_all_other_texts(spark, monkeypatch, block_chars):
    monkeypatch.setattr(lm_scoring, "BLOCK_CHARS", block_chars)
    rng = np.random.default_rng(8)
    texts = {i: " ".join(rng.choice(["a", "b", "C", "dd", "e", "f"], rng.integers(1, 30))) for i in range(60)}
    texts |= {60: None, 61: " \n", 62: texts[0], 63: "a a a a"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    named = {i for i in texts if i % 3 == 0}
    found = lm_scoring.score_by_examples(docs, docs.where("doc_id % 3 = 0")).collect()
    assert len(found) == len(texts)
    for row in found:
        target, background = brute_losses(texts, named, row.doc_id), brute_losses(texts, set(texts), row.doc_id)
        assert (row.target_loss, row.background_loss) == ((None, None) if target is None else pytest.approx((target, background)))


def test_toxicity_on_held_out_texts():
    rng = np.random.default_rng(2)
    plain, marks = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], ["vile", "awful", "nasty"]
    text = lambda toxic: " ".join([*rng.choice(plain, 40), *(rng.choice(marks, 2) if toxic else [])])
    sample = lambda n, share: [toxicity.features(text(rng.random() < share)) for _ in range(n)]
    weights = toxicity.fit([sample(200, 1), sample(1000, 0.1)], 0.1)
    score = lambda f: toxicity._sigmoid(weights[f].sum() + weights[-1])
    assert np.mean([score(f) >= 0.5 for f in sample(200, 1)]) > 0.95
    assert np.mean([score(f) >= 0.5 for f in sample(200, 0)]) < 0.05
    assert toxicity.fit([[], []], 0.1)[-1] < 0 and len(toxicity.features(None)) == 0


def test_toxicity_is_learned_where_every_document_is_labelled(spark):
    texts = [(i, " ".join(f"w{chr(97 + (i * k) % 26)}" for k in range(1, 9)) + (" vile awful" if i % 5 == 0 else "")) for i in range(300)]
    folder = scratch_path(spark, "toxic-test")
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i, _ in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert {r.doc_id: r.predicted for r in queries.toxic_documents(spark, folder).collect()} == dict(labels)


def test_plain_span_stays_beside_the_whole_it_is_part_of():
    text = "ask jo dot doe@example.com now"  # made up for the test
    plain, spans = personal_data.all_spans(text)
    assert plain == [(11, 26, "email")] and spans == [(4, 26, "email"), (11, 26, "email")]
    assert personal_data.redacted(text, spans) == "ask <EMAIL> now"


def test_archives_hold_valid_records(spark):
    html = "<p>made up for the test</p>" * 50
    folder = scratch_path(spark, "warc-valid")
    captures = warc.write_archives(spark.createDataFrame([(1, "http://a.example.com/", html), (2, "http://b.example.com/", html)], "page_id long, url string, html string"), folder)
    for capture in captures.collect():
        with open(capture.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(capture.start)
            version, _, rest = gzip.decompress(archive.read(capture.length)).partition(b"\r\n")
        head, _, block = rest.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
        assert version == b"WARC/1.1" and {"WARC-Type", "WARC-Record-ID", "Content-Length"} <= set(headers)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", headers["WARC-Date"])
        assert headers["Content-Type"] == "application/http; msgtype=response"
        assert len(block) == int(headers["Content-Length"]) + 4 and block.endswith(b"\r\n\r\n")
        status, _, payload = block[:-4].partition(b"\r\n\r\n")
        assert status.startswith(b"HTTP/1.1 200 OK") and payload.decode() == (html if capture.page_id == 2 else "")


def test_warc_round_trip(spark, nothing):
    long = "<p>ünï\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = [(1, "http://a.example.com/x?y=1", long), (2, "http://b.example.com/", long), (3, None, None), (4, "http://[bad", "short"), (5, "http://a.example.com/x?y=1", "short"), (None, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_path(spark, "warc-test")
    got = {r.page_id: r for r in warc.read_records(warc.write_archives(table, folder)).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert bytes(got[page].payload) == (b"" if page == 1 else payload)
    assert (got[1].record_type, got[1].refers_to, got[2].record_type, got[2].refers_to) == ("revisit", 2, "response", None)
    found = warc.lookup(spark, folder, ["http://a.example.com/x?y=1", "http://absent.example.com/"]).collect()
    assert sorted(r.page_id for r in found) == [1, 5]
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(empty, scratch_path(spark, "warc-test"))).collect() == []


def test_secret_scan_tells_secrets_from_lookalikes(spark, nothing):
    # Made-up secrets, and checksums of the same shape.
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()[:40]
    labelled = [(f"see password={digest(i)[:20]} here", 1) for i in range(150)] + [(f"at commit {digest(i)} we", 0) for i in range(150)]
    forest = secret_scan.train(spark.createDataFrame(labelled, "text string, is_secret int"))
    texts = [(1, f"my password={digest(999)[:20]} is"), (2, f"in commit {digest(998)} of"), (3, None), (4, "")]
    found = secret_scan.secrets(spark.createDataFrame(texts, "doc_id long, text string"), forest).collect()
    assert [(r.doc_id, r.at_word, r.fingerprint) for r in found] == [(1, 1, hashlib.sha256(digest(999)[:20].encode()).hexdigest())]
    assert secret_scan.secrets(nothing, forest).collect() == []


def test_every_candidate_of_a_word_is_judged(spark):
    # Made-up secrets.
    key = hashlib.sha256(b"made up").hexdigest()[:40]
    texts = [(1, f'{{"id":"order-20240101","api_key":"{key}"}}'), (2, "with password=hunter2 in"), (3, "the token: swordfish. Then"), (4, "no such words")]
    found = secret_scan.candidates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.at_word, r.value) for r in found) == [(1, 0, key), (1, 0, "order-20240101"), (2, 1, "hunter2"), (3, 2, "swordfish")]
    assert [("api_key" in r.before, "order" in r.before) for r in found if r.value == key] == [(True, False)]
