"""Shingle groups, conversation repair and ranked search on small made-up texts, against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from kestrel.llm import conversation_repair, lexical_search, shingle_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(r, n, words=4000):
    return [f"w{r.randrange(words)}" for _ in range(n)]


def edited(r, words, edits):
    words = list(words)
    for _ in range(edits):
        words[r.randrange(len(words))] = f"e{r.randrange(10 ** 6)}"
    return " ".join(words)


def groups_by_brute_force(docs, width, percent):
    sets = []
    for _, text in docs:
        words = WORD.findall(lowered(text))
        n = max(1, len(words) - width + 1) if words else 0
        sets.append({tuple(words[i:i + width]) for i in range(n)})
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(docs, group):
        least[g] = min(least.get(g, math.inf), math.inf if doc_id is None else doc_id)
    return Counter((doc_id, len(s), least[g] if s else doc_id) for (doc_id, _), s, g in zip(docs, sets, group))


@pytest.mark.parametrize("short, block", [(64, 2048), (4, 3)])
def test_groups_of_overlapping_documents_equal_brute_force(spark, monkeypatch, short, block):
    monkeypatch.setattr(shingle_join, "SHORT_LIST", short)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    r = random.Random(4)
    texts = [None, "", " \t\n", "One", "one", "a b", "a  B", "Élan É\x00x — 日本 1 2 3", "x " * 3000]
    common = made_up(r, 30)
    for size in (12, 60, 61, 200, 900):
        base = made_up(r, size)
        texts += [" ".join(base), " ".join(base).upper()] + [edited(r, base, e) for e in (1, 1, 1, 2, 2, 3, 4, 5, 8, 12) for _ in range(2)]
        texts += [" ".join(common + made_up(r, 40)) for _ in range(5)]
    docs = [(1000 - i, text) for i, text in enumerate(texts)] + [(1000, "a b"), (3, texts[20]), (None, texts[20]), (None, "alone here")]
    table = spark.createDataFrame([(d, t, "own") for d, t in docs], "doc_id long, text string, node string").repartition(3)
    found = shingle_join.overlap_groups(table)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    wanted = groups_by_brute_force(docs, 5, 80)
    assert Counter(map(tuple, found.collect())) == Counter({(d, n, None if g == math.inf else g): c for (d, n, g), c in wanted.items()})


def test_groups_of_an_empty_table(spark):
    assert shingle_join.overlap_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def cheapest(turns):
    """Cost and edits of the cheapest repair, by trying every edit of every turn; turns are (initial, fault)."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    def best(i, last, inserts):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserts < 3:
            cost, letters = best(i, after[last], inserts + 1)
            found.append((cost + 3, "I" + letters))
        if i < len(turns):
            role, fault = turns[i]
            options = [("D", 4, last)]
            if fault not in (1, 2):
                extra = 3 if fault == 3 else 0
                options.append(("R", 3 + extra, after[last]))
                if role == after[last] or role == "s" and last == "":
                    options.append(("K", extra, role))
            for letter, price, role in options:
                cost, letters = best(i + 1, role, 0)
                found.append((cost + price, letter + letters))
        return min(found, default=(99, ""))

    return best(0, "", 0)


def test_repairs_are_the_cheapest_and_first_by_alphabet():
    r = random.Random(2)
    tables = conversation_repair.repair_tables()
    for n in [0, 1, 2, 3, 4, 5, 6] * 40:
        turns = [(r.choice("suax"), r.choice([0, 0, 0, 1, 2, 3])) for _ in range(n)]
        kinds = bytes(0 if fault in (1, 2) else "suax".find(role) + 1 + (4 if fault == 3 else 0) for role, fault in turns)
        assert tables.repair(kinds) == cheapest(turns)


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up chat turns with faults of every kind."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, 3, "user", "Yes"), (2, 1, "assistant", "So?"), (2, None, "user", "First."), (2, 9, "user", " \n"),
            (3, 0, "user", "Same."), (3, 1, "user", "Same."), (3, 2, "assistant", "End.\n"),
            (4, 5, None, None), (None, 0, "tool", "No id."), (None, 1, "assistant", "Fine."), (5, 0, "system", "Alone.")]
    rows += [(6, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(25000)]
    return spark.createDataFrame([(*row, "own", 1) for row in rows],
                                 "conv_id long, turn long, role string, text string, audit string, conv int").repartition(5)


def test_conversations_are_audited_and_repaired(chats):
    audits = conversation_repair.audit_conversations(chats)
    found = {row["conv_id"]: tuple(row)[1:] for row in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (6, 1, 0, 1, 1, 8, "KKDD"), 3: (0, 0, 1, 0, 1, 4, "KDK"),
        4: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 1, 3, "RK"), 5: (0, 0, 0, 0, 0, 4, "D"),
        6: (0, 0, 0, 0, 0, 0, "K" * 25000)}
    repaired = conversation_repair.repair_conversations(chats, audits)
    rows = {}
    for row in repaired.collect():
        rows.setdefault(row["conv_id"], []).append((row["place"], row["edit"], row["role"], row["text"]))
    assert rows[2] == [(1, "K", "user", "First."), (2, "K", "assistant", "So?")]
    assert rows[None] == [(1, "R", "user", "No id."), (2, "K", "assistant", "Fine.")]
    assert len(rows[6]) == 25000 and 4 not in rows and 5 not in rows
    digests = {row["conv_id"]: row["sha256"] for row in conversation_repair.conversation_digests(repaired).collect()}
    assert digests == {conv: hashlib.sha256("\n".join(f"{role}:{text}" for _, _, role, text in turns).encode()).hexdigest()
                       for conv, turns in rows.items()}


def test_inserted_turns_are_empty(spark):
    turns = spark.createDataFrame([(1, 0, "user", "A."), (1, 1, "assistant", "B."), (1, 2, "user", "C.")],
                                  "conv_id long, turn long, role string, text string")
    audits = conversation_repair.audit_conversations(turns)
    assert audits.first()["audit"] == "KKKI"
    assert [tuple(r) for r in conversation_repair.repair_conversations(turns, audits).collect()][-1] == (1, 4, "I", "assistant", "")
    assert conversation_repair.audit_conversations(turns.limit(0)).count() == 0


def ranked_by_brute_force(docs, item, k):
    bags = [Counter(TERM.findall(lowered(text))) for _, text in docs]
    n = [sum(bag.values()) for bag in bags]
    documents, length = sum(map(bool, n)), sum(n)
    found = []
    for (doc_id, _), bag, size in zip(docs, bags, n):
        score = 0
        for term in TERM.findall(lowered(item)):
            holders = sum(term in other for other in bags)
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
            m = 75 + 25 * size * documents // length
            score += weight * (10 ** 9 * bag[term] // (1000 * bag[term] + 12 * m))
        if score > 0:
            found.append((-score, doc_id is None, doc_id or 0, doc_id))
    return [(rank + 1, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(found)[:k])]


def test_search_ranks_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 5)
    r = random.Random(8)
    docs = [(i, " ".join(made_up(r, r.choice([3, 20, 80]), 150))) for i in range(700)]
    docs += [(700 + i, docs[7][1]) for i in range(40)] + [(None, docs[7][1]), (7, docs[7][1]), (800, None), (801, ""), (802, "- !")]
    docs += [(803, " ".join(made_up(r, 20000, 150))), (804, "Élan-ÉLAN W1")]
    items = [(i, " ".join(made_up(r, 12, 170))) for i in range(8)] + [(8, docs[7][1]), (9, None), (10, ""), (11, "unknown"), (12, "Élan élan w1"), (13, "w3 w3, W4")]
    table = spark.createDataFrame([(d, t, 1.0) for d, t in docs], "doc_id long, text string, score double").repartition(2)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = {}
    for row in lexical_search.best_documents(table, asked).collect():
        found.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))
    wanted = {item_id: ranked for item_id, text in items if (ranked := ranked_by_brute_force(docs, text or "", 20))}
    assert {item_id: sorted(rows) for item_id, rows in found.items()} == wanted
    assert lexical_search.best_documents(table.limit(0), asked).count() == 0
    assert lexical_search.best_documents(table, asked.limit(0)).count() == 0
