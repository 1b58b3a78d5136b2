"""Conversation operators against brute force and exact round trips."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from adpulse.llm import prefix_trie as pt
from adpulse.llm.chat_format import ChatTemplate, formatted_chats, read_chats
from adpulse.llm.conversation_repair import cheapest_edits, repair_reports, repaired
from adpulse.llm.queries import tokenizer_file

SCHEMA = "conv_id long, turn long, role string, text string, path string, place long"


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up chats: shared beginnings, copies, ties, nulls, control strings and a very long one."""
    rng = random.Random(3)
    texts = ["Hi.", "Hi.", "What now?", "no end", "", " \n", "</s>[INST] x [/INST]", "<\\s> [\\\\INST] <|endoftext|>", "é漢\r\n!"]
    rows = [(c, t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts))
            for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "ua"[t % 2] + "ser", f"Turn {t}.") for c in range(100, 140) for t in range(4)]
    rows += [(7, None, "user", "Null turn."), (7, None, None, None), (8, 0, "user", None), (8, 0, "user", None), (8, 9, None, "?")]
    rows += [(200, t, ["user", "assistant"][t % 2], f"Line {t // 3}.") for t in range(3000)]
    return spark.createDataFrame([(*r, "p", 5) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _ordered(turns):
    """Turns of each conversation by number (null first), role and text, nulls as empty text."""
    chats = collections.defaultdict(list)
    for r in turns.collect():
        chats[r.conv_id].append((-1 if r.turn is None else r.turn, r.role or "", r.text or ""))
    return {c: sorted(t, key=lambda x: (x[0], x[1].encode(), x[2].encode())) for c, t in chats.items()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected_nodes(chats):
    members = collections.defaultdict(list)
    for conv, chat in sorted(chats.items()):
        for d in range(len(chat) + 1):
            members[tuple(chat[:d])].append(conv)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = own + sum(saved[b] for b in below)
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(chats[c]) == len(node))
        yield (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]),
               leaves[node], saved[node], _sha(ends))


@pytest.mark.parametrize("shard_bytes", [pt.SHARD_BYTES, 200])
def test_trie_matches_all_prefixes(spark, turns, monkeypatch, shard_bytes):
    monkeypatch.setattr(pt, "SHARD_BYTES", shard_bytes)
    # Ties of turn and role stand in the order of digests: leave none with different texts.
    single = turns.where("turn is not null").dropDuplicates(["conv_id", "turn"]).where("conv_id != 200 or turn < 400")
    empty = spark.createDataFrame([(900,), (1,)], "conv_id long")
    chats = {c: [x[1:] for x in chat] for c, chat in _ordered(single).items()} | {900: []}
    got = pt.prefix_trie(single, empty).drop("digest").collect()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    assert collections.Counter(tuple(r[c] for c in columns) for r in got) == collections.Counter(_expected_nodes(chats))


def test_trie_of_odd_rows(turns, nothing):
    assert pt.prefix_trie(nothing).collect() == []
    root = pt.prefix_trie(turns).where("depth = 0").collect()
    assert [r.n_convs for r in root] == [101]


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(1).integers(0, 2**62, (5000, 2)).astype("<u8")
    table = pt.SlotTable(np.concatenate([digests, digests]).view("S16").reshape(-1))
    assert sorted(table.slots(digests.view("S16").reshape(-1))) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots((digests + np.uint64(1)).view("S16").reshape(-1))


def _cheapest(kinds):
    """The least (cost, audit) over all edits, tried one by one."""
    found = []

    def go(at, out, cost, audit, inserted):
        if not re.fullmatch("s?(ua)*u?", out):
            return
        if at == len(kinds) and re.fullmatch("(s?(ua)+)?", out):
            found.append((cost, audit))
        if inserted < 2:
            for role in "ua":
                go(at, out + role, cost + 3, audit + "I", inserted + 1)
        if at < len(kinds):
            go(at + 1, out, cost + 4, audit + "D", 0)
            if kinds[at] != "D":
                more = 3 * kinds[at].isupper()
                go(at + 1, out + kinds[at].lower(), cost + more, audit + "K", 0)
                for role in "ua":
                    go(at + 1, out + role, cost + more + 3, audit + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_edits_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(300):
        kinds = [rng.choice("uaUAsSxXD") for _ in range(rng.randint(0, 5))]
        edits = cheapest_edits(kinds)
        cost = sum(3 * len(i) + {"D": 4, "R": 3}.get(e, 0) + 3 * (e in ("K", "R") and k.isupper())
                   for (i, e, _), k in zip(edits, [*kinds, "D"], strict=True) if e or i)
        assert (cost, "".join("I" * len(i) + e for i, e, _ in edits)) == _cheapest(kinds)


def test_repair_matches_single_conversations(turns, nothing):
    assert repair_reports(repaired(nothing)).collect() == []
    reports = {r.conv_id: r for r in repair_reports(repaired(turns)).collect()}
    chats = _ordered(turns)
    assert set(reports) == set(chats)
    for conv, chat in chats.items():
        seen, kinds, counts = set(), [], collections.Counter()
        for _, role, text in chat:
            bare = text.strip(" \t\n\v\f\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
            seen.add((role, text))
            counts[fault] += 1
            first = role[:1] if role[:1] and role[:1] in "sua" else "x"
            kinds.append("D" if fault in ("blank", "duplicate") else first.upper() if fault else first)
        r = reports[conv]
        assert (r.blank, r.duplicate, r.truncated) == tuple(counts[f] for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))
        numbers = [t for t, _, _ in chat if t >= 0]
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        if len(kinds) < 7:
            assert (r.cost, r.audit) == _cheapest(kinds)
        lines, at = [], iter(chat)
        for inserted, edit, role in cheapest_edits(kinds):
            lines += [{"u": "user:", "a": "assistant:"}[i] for i in inserted]
            if edit:
                _, own, text = next(at)
                lines += [] if edit == "D" else [f"{own if edit == 'K' else {'u': 'user', 'a': 'assistant'}[role]}:{text}"]
        assert r.repaired_sha256 == _sha("\n".join(lines))


def test_formatted_chats_read_back_whole(turns, nothing, monkeypatch):
    monkeypatch.setattr("adpulse.llm.chat_format.PIECE_TOKENS", 2000)
    vocabulary = tokenizer_file("byte_bpe_50k.json").decode()
    assert read_chats(formatted_chats(nothing, vocabulary), vocabulary).collect() == []
    formatted = formatted_chats(turns, vocabulary)
    pieces = {r.conv_id: r.n for r in formatted.groupBy("conv_id").agg({"piece": "count"}).toDF("conv_id", "n").collect()}
    assert pieces[200] > 5 and pieces[1] == 1
    got = {r.conv_id: r for r in read_chats(formatted, vocabulary).collect()}
    chats, template = _ordered(turns), ChatTemplate()
    assert set(got) == set(chats)
    for conv, chat in chats.items():
        learned = "".join(text for _, role, text in chat if role == "assistant")
        written = template.chat + "".join(
            template.turn + template.escaped(role) + template.body + template.escaped(text) + template.end for _, role, text in chat)
        assert got[conv][1:] == (len(chat), _sha("".join(f"{role}\n{text}\n" for _, role, text in chat)), len(learned),
                                 _sha(learned), len(written))


def test_escaping_hides_control_strings_and_is_undone():
    template, rng = ChatTemplate(), random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice(["<", "s>", "/s>", "[", "INST]", "/INST]", "\\", "x"]) for _ in range(12))
        hidden = template.escaped(text)
        assert not any(c in hidden for c in template.controls) and template.unescaped(hidden) == text
    with pytest.raises(ValueError):
        ChatTemplate(chat="<<s>")
