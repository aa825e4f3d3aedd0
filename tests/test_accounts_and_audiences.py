"""Duplicate accounts, similar channels and phrase search against plain brute force."""

import random

import pytest
import regex

from castlake.plans import accounts, phrases, similar
from tables import table


def test_a_long_chain_of_shared_emails_and_logins_is_one_group(spark, scratch):
    chain = [{"user_id": i, "email": f"Mail{i // 2}@x" if i % 4 < 2 else f"mAIL{i // 2}@x", "login": f"l{(i + 1) // 2}"} for i in range(2, 60)]
    others = [
        {"user_id": 100, "email": " ", "login": " "}, {"user_id": 101, "email": " ", "login": " "},
        {"user_id": 102, "email": "é@x", "login": "A"}, {"user_id": 103, "email": "É@x", "login": "a"},
        {"user_id": 104, "email": None, "login": "é@x"}, {"user_id": 105, "email": None, "login": ""},
    ]
    got = accounts.duplicate_accounts(table(spark, "users", chain + others)).collect()
    assert {(r.user_id, r.account_id, r.group_size) for r in got} == {(i, 2, 58) for i in range(2, 60)}


def brute_force(follows, k):
    held = {}
    for user, channel in follows:
        held.setdefault(channel, set()).add(user)
    out = set()
    for a, x in held.items():
        near = sorted((-len(x & y) / len(x | y), b, len(x & y)) for b, y in held.items() if b != a and x & y)
        out |= {(a, i + 1, b, shared, -s) for i, (s, b, shared) in enumerate(near[:k])}
    return out


@pytest.mark.parametrize("many,first", [(200, 64), (3, 1), (1, 2), (0, 1)])
def test_similar_channels_equal_brute_force(spark, many, first):
    rng = random.Random(many)
    follows = [(u, rng.randrange(60)) for u in range(40) for _ in range(rng.choice([1, 2, 6]))]
    follows += [(u, c) for u in (900, 901) for c in range(0, 60, 1 + u % 2)]  # follow every, or every other channel
    follows += [(902, c) for c in range(100, 130)]  # the only follower of thirty channels
    rows = [{"subscription_id": i, "user_id": u, "channel_id": c} for i, (u, c) in enumerate(follows + follows[:9])]
    got = similar.similar_channels(table(spark, "subscriptions", rows), 3, many, first).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(follows, 3)


def test_a_user_with_very_many_channels_does_not_pair_them_all(spark):
    """A channel with one follower needs only the head of that follower's list."""
    rows = [{"subscription_id": i, "user_id": 1, "channel_id": i} for i in range(3_000)]
    got = similar.similar_channels(table(spark, "subscriptions", rows), 2).collect()
    assert {(r.channel_id, r.similar_channel_id) for r in got if r.channel_id > 1} == {(c, o) for c in range(2, 3_000) for o in (0, 1)}


def plain_words(text):
    simple = "".join({"İ": "i"}.get(c, c.lower()) for c in text or "")
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", simple)


def test_phrases_are_found_as_by_a_full_scan(spark, scratch):
    rng = random.Random(4)
    parts = ["good", "Night", "GG", "wp", "ΣΑΣ", "σας", "İz", "é", "é", "😀", "-", "², 7"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", ", ", "  "]) for _ in range(rng.randrange(9))) for _ in range(300)]
    texts += [None, "", "gg gg gg gg", "goodnight"]
    rows = [{"message_id": i, "message_text": t} for i, t in enumerate(texts)]
    phrases.write_index(table(spark, "messages", rows + rows[:50] + rows[-2:]), f"{scratch}/index")
    wanted = ["good night", "GG, gg", "σας", "ΣΑΣ wp", "İz", "...", "é", "gg wp", "gg wp", "no such words"]
    got = {(r.phrase, r.message_id): r.match_count for r in phrases.find_phrases(spark, f"{scratch}/index", wanted).collect()}
    expected = {}
    for phrase in wanted:
        p = plain_words(phrase)
        for i, text in enumerate(texts):
            w = plain_words(text)
            n = sum(w[j : j + len(p)] == p for j in range(len(w) - len(p) + 1)) if p else 0
            if n:
                expected[phrase, i] = n
    assert got == expected


def test_a_lookup_filters_the_index_by_word(spark, scratch):
    phrases.write_index(table(spark, "messages", [{"message_text": "gg wp"}]), f"{scratch}/index")
    plan = phrases.find_phrases(spark, f"{scratch}/index", ["gg"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,gg)" in plan or "In(word" in plan
