"""Small marketplace datasets for tests. All users, merchants and malformed lines are synthetic."""

import random

LOG_HEADER = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"
PROFILE_HEADER = "user_id,age_range,gender"

# Example dataset with hand-computed expected results. User 4 has a blank age, user 5 has a blank gender,
# users 6 and 9 have the codes for "unknown", and user 99 has no profile.
EXAMPLE_PROFILES = f"""\
{PROFILE_HEADER}
1,2,0
2,3,1
3,4,0
4,,1
5,3,
6,0,0
7,7,1
8,8,0
9,1,2
12,6,0
"""
# Covers a click before a purchase, the colliding keys (1, 23) and (12, 3), a duplicate row and a blank action.
EXAMPLE_LOG = f"""\
{LOG_HEADER}
1,23,5,100,7,1111,0
1,23,5,100,7,1111,2
1,23,5,100,7,1111,3
12,3,6,200,,1111,2
1,24,6,100,7,0511,1
2,3,6,200,,1111,2
2,3,6,200,,1111,2
3,24,6,100,7,1111,2
4,23,5,100,7,1111,2
5,3,6,200,,1111,3
6,24,6,100,7,1111,2
7,25,5,300,8,1111,2
8,25,5,300,8,1111,2
9,25,5,300,8,1111,0
99,26,5,300,8,1111,0
2,26,5,300,8,1111,
"""
# Merchant 999 has no log rows.
EXAMPLE_TRAIN = (
    "user_id,merchant_id,label\n3,999,0\n1,100,1\n4,999,0\n2,200,0\n99,300,0\n"
)
EXAMPLE_TEST = "user_id,merchant_id,prob\n3,999,\n1,100,\n4,999,\n2,200,\n99,300,\n"

# Deliberately malformed field values and lines.
_BAD_FIELDS = [
    "",
    " 2",
    "2 ",
    "2 ",
    "2 ",
    "+2",
    "02",
    "+",
    "-1",
    "x",
    "3.0",
    '"2"',
    '"1,2"',
    "２",
    "NULL",
]
_HUGE_NUMBERS = [str(2**31), str(2**63 - 1), str(2**63), "0" * 25 + "2"]
_MALFORMED_LINES = [
    "",
    "  ",
    ",,,,,,",
    "1;2;3",
    "1，2，3",
    "#1,2,1",
    "junk " * 12_000,
    "1111," * 30_000,
]
_EDGE_CASE_DAYS = [
    None,
    "",
    "618",
    "0631",
    "0229",
    "11-11",
    "n/a",
    "N/A",
    "1111 ",
    "１" * 4,
    "1111 ",
    "999999999",
]


def _generate_positions(rng: random.Random, n: int) -> list[int]:
    """Return unique, shuffled positions in widely spaced clusters, some negative and some near the 64-bit limit."""
    positions = [
        rng.choice([-(2**62), -n // 2, 2**20, 2**40, 2**63 - 1 - n]) + index
        for index in range(n)
    ]
    rng.shuffle(positions)
    return positions


def _generate_export_lines(
    rng: random.Random, header: str, records: list[tuple]
) -> list[tuple]:
    lines = [header, *_MALFORMED_LINES]
    for record in records:
        fields = ["" if value is None else str(value) for value in record]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(_BAD_FIELDS + _HUGE_NUMBERS)
        fields = rng.choices(
            [fields, fields[:-1], [*fields, "app"], [*fields, "", ""]], [17, 1, 1, 1]
        )[0]
        lines.append(",".join(fields))
    rng.shuffle(lines)
    numbered_lines = list(
        zip(sorted(_generate_positions(rng, len(lines) + 1)), [header, *lines])
    )
    rng.shuffle(numbered_lines)
    return numbered_lines


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with user and merchant skew, nulls, duplicates, invalid codes, large IDs and malformed lines."""
    rng = random.Random(1)

    def random_user_id():
        return rng.choice(
            [
                1,
                rng.randrange(2, 60),
                rng.choice([None, -5, 2**62, 2**62 + 1, 12, 30, 45]),
            ]
        )

    def random_merchant_id():
        return rng.choice(
            [7, rng.randrange(150), rng.choice([None, 2**40, 1, 2, 3, 4])]
        )

    def random_action():
        day = rng.choice(
            [
                "1111",
                "1111",
                "1111",
                "0511",
                "1110",
                "1112",
                rng.choice(_EDGE_CASE_DAYS),
            ]
        )
        item = rng.choice(
            [rng.randrange(160), rng.randrange(160), rng.choice([None, 3, 23, -5])]
        )
        action_type = rng.choice(
            [0, 0, 0, 1, 2, 2, 3, rng.choice([None, -1, 9, 2**31 - 1])]
        )
        return (
            random_user_id(),
            item,
            rng.choice([None, 1, 2, 3]),
            random_merchant_id(),
            rng.choice([None, 1]),
            day,
            action_type,
        )

    def random_profile():
        return (
            random_user_id(),
            rng.choice([None, -1, 2, 3, *range(10)]),
            rng.choice([None, -1, 0, 0, 0, 1, 1, 1, 2, 3]),
        )

    return {
        "user_log": [
            (position, *random_action()) for position in _generate_positions(rng, 3_000)
        ],
        "user_info": [random_profile() for _ in range(150)],
        "train_pairs": [
            (
                p,
                random_user_id(),
                random_merchant_id(),
                rng.choice([None, -1, 1, 1, *[0] * 6]),
            )
            for p in _generate_positions(rng, 300)
        ],
        "test_pairs": [
            (position, random_user_id(), random_merchant_id(), None)
            for position in _generate_positions(rng, 200)
        ],
        "user_log_lines": _generate_export_lines(
            rng, LOG_HEADER, [random_action() for _ in range(2_000)]
        ),
        "user_info_lines": _generate_export_lines(
            rng, PROFILE_HEADER, [random_profile() for _ in range(200)]
        ),
    }


def buys_again(user_id: int) -> bool:
    """Return the ground-truth label for a train or test user in ``generate_learnable_tables``."""
    return user_id % 4 == 0


def generate_learnable_tables() -> dict[str, list[tuple]]:
    """Generate tables where repeat buyers purchase more and others click more, with class overlap and edge cases."""
    rng = random.Random(2)
    users = range(1, 801)
    actions = []
    for user in users:
        clicks = rng.randint(0, 4) if buys_again(user) else rng.randint(2, 8)
        purchases = rng.randint(2, 6) if buys_again(user) else rng.randint(1, 3)
        for action_type in [0] * clicks + [2] * purchases:
            item = rng.randrange(6)
            category = rng.randrange(3)
            day = f"11{rng.randint(8, 11):02d}"
            actions.append((user, item, category, user % 7, None, day, action_type))
    train = [(user, user % 7, int(buys_again(user))) for user in users[:600]]
    test = [(user, user % 7, None) for user in users[600:]]
    train = [(None, 1, 0), *train, train[3], (1, 1, None), (2, 2, -1)]
    test = [(None, None, None), *test, test[3], (601, None, None)]
    return {
        "user_log": [(position, *row) for position, row in enumerate(actions)],
        "user_info": [
            (user, rng.choice([None, *range(9)]), rng.randrange(3))
            for user in users
            if user % 50
        ],
        "train_pairs": [(3 * i, *row) for i, row in enumerate(train)],
        "test_pairs": [(3 * i, *row) for i, row in enumerate(test)],
    }
