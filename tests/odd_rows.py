"""A small, fully synthetic product review dataset with a high proportion of edge-case values."""

import datetime
import math
import random

from tests.support import make_line_records, add_sequential_ids

HOT_PRODUCT = "B0HOT00000"
PRODUCTS = [HOT_PRODUCT, "b0hot00000", "", " ", "0000000001", "\uffff", "😀"] + [
    f"B0ITEM{number:04}" for number in range(40)
]
USERS = [None, "", " ", "ann", "Ann", 'a,"b"\n', "\uffff", "😀"] + [
    f"u{n}" for n in range(120)
]
NAMES = [
    None,
    "",
    "Kim",
    "kim",
    "Kim ",
    "Zoë",
    "Zoe\u0308",
    "A &amp; B",
    "😀",
    "\uffff",
]
BRANDS = [
    None,
    "",
    " ",
    "Acme",
    "ACME",
    " Acme ",
    'A "B", C',
    "Two\nLines",
    "CR\r\nLF",
    "\\",
    '""',
]
CATEGORIES = [None, "", "Audio", "audio", "Cables &amp; More", "&amp;amp;"]
STAR_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0] * 4 + [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    3.5,
    1.005,
    7.0,
]
PRICES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -3.0,
    0.005,
    1.005,
    2.675,
    19.99,
    20.0,
    100.0,
    123456.78,
]
RAW_PRICES = [
    None,
    "",
    " ",
    "$19.99",
    "$1,299.99",
    "$5.00 - $9.00",
    "$$3",
    " 8 ",
    "7 USD",
    "1e3",
]
RAW_PRICES += [
    "$ 4.5",
    "-$2",
    "+6",
    "7d",
    "NaN",
    "Infinity",
    "5\n",
    "\t5",
    ".5",
    "5.",
    "٣",
    "$",
]
VOTES = [
    None,
    "",
    " ",
    "3",
    "1,234",
    "2.7",
    "-2.7",
    "n/a",
    " 7 ",
    "-1",
    "+4",
    "1e3",
    "7\n",
    ",",
]
VOTES += [
    "2147483647",
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "9" * 45,
    "0" * 30 + "5",
]
UNIX_TIMESTAMPS = [
    None,
    0,
    -1,
    1388534399,
    1388534400,
    1556496000,
    -62135596800,
    -62135596801,
]
UNIX_TIMESTAMPS += [253402300799, 253402300800, 2**63 - 1, -(2**63)]
DATES = [
    None,
    datetime.date(1969, 12, 31),
    datetime.date(2016, 2, 29),
    datetime.date(2016, 3, 1),
]
HTML_TEXTS = [None, "", " ", "<br/>", "<b>Good</b>&nbsp;&nbsp;phone &amp; case"]
HTML_TEXTS += ["a &amp;lt;b&amp;gt; c", "5 < 6 and 7 > 3"]
HTML_TEXTS += ["<> <a\nb> <", "x\v\f\ry\u00a0 \t", "&amp;nbsp; &AMP; &#39; &quot;"]
HTML_TEXTS += [
    '[">#1,234 in Audio"]',
    "<a id=B0ITEM0001>B0ITEM0001B0ELSEWHERE b0item0002",
    "😀" * 70,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "tiny",
    "sixsix",
    "😀😀😀😀😀",
    "12345678",
    "Don't buy well-made 4K",
]
EDGE_CASE_TEXTS += [
    "CAFÉ naïve",
    "tab\tseparated\nlines\u00a0here",
    "long " * 3000 + "ending",
]
POSITIVE_WORDS = ["superb", "crisp", "sturdy", "LOVELY"]
NEGATIVE_WORDS = ["awful", "broken", "flimsy", "didn't"]
FILLER_WORDS = ["the", "with", "product", "price", "works"] + [
    f"{first}{second}word" for first in "abcdefghi" for second in "abcdefghi"
]
STOP_WORDS = {
    "english": ["the", "with", "didn't", "t"],
    "sentiment": ["product"],
    "keywords": ["product", "works"],
    "deep_dive": ["product", "price"],
}

# Deliberately corrupted input lines, mapped to their expected rejection reasons.
BAD_LINES = {
    "": "blank",
    " \t\v": "blank",
    "\u00a0": "malformed",
    "null": "not_object",
    "nan": "not_object",
    "17": "not_object",
    "'text'": "not_object",
    '[{"asin": "A"}]': "not_object",
    '{"asin": "A"': "malformed",
    '{"asin": "A"}{"asin": "B"}': "malformed",
    '{"asin": "A"}, {"asin": "B"}': "malformed",
    '{"asin": "A"}]': "malformed",
    '{"asin": "A"} and more': "malformed",
    '{"asin": unknown}': "malformed",
    '{"overall": NaN}': "malformed",
    '{"overall": 2 + 3}': "malformed",
    '{"asin": str(1)}': "malformed",
    "set()": "malformed",
    "1 + 2j": "malformed",
    "<html>502</html>": "malformed",
    "[" * 5000: "malformed",
}
REVIEW_LINES = [
    '{"reviewerID": "u1", "asin": "A", "overall": 5, "reviewText": "crisp \\u00e9 \\/ sound"}',
    "{'reviewerID': 'u2', 'asin': 'A', 'overall': ' 2 ', 'verified': True, 'vote': 3,}",
    '{"reviewerID": "u3", "asin": "A", "overall": nan, "vote": None, "verified": false}',
    '{"asin": "B", "asin": "C", "Asin": "D", "overall": 4.5, "unixReviewTime": 86400}',
    '{"asin": 12, "overall": "five", "unixReviewTime": "86400", "image": ["x"]}',
    " {} ",
]
PRODUCT_LINES = [
    '{"asin": "A", "brand": "Acme", "price": "$1.005", "also_buy": ["C", null], "rank": ["#1"]}',
    "{'asin': 'A', 'brand': 'Acme', 'price': 2, 'description': 'one paragraph'}",
    '{"asin": "C", "brand": "Bolt", "price": nan, "details": {"Size": [1, {"deep": true}]}}',
    '{"asin": "12", "brand": "Cobalt", "price": "3", "also_buy": [1]}',
]


def tables(seed=7):
    rng = random.Random(seed)
    pick = rng.choice

    def pick_product_id():
        return (
            HOT_PRODUCT if rng.random() < 1 / 3 else pick([None, "unlisted", *PRODUCTS])
        )

    def make_review_fields():
        rating = pick(STAR_RATINGS)
        sentiment_words = POSITIVE_WORDS if (rating or 0) > 3 else NEGATIVE_WORDS
        words = rng.choices(FILLER_WORDS, k=rng.randrange(12)) + rng.choices(
            sentiment_words, k=2
        )
        return {
            "overall": rating,
            "review_text": (
                pick(EDGE_CASE_TEXTS + HTML_TEXTS)
                if rng.random() < 0.2
                else " ".join(words)
            ),
            "summary": pick(HTML_TEXTS),
            "verified": pick([None, True, False]),
            "style": pick(
                [None, {"color": None, "size": None}, {"color": "Red", "size": " S"}]
            ),
            "unix_review_time": pick(UNIX_TIMESTAMPS),
        }

    def make_product_fields():
        related_ids = rng.choices([None, "elsewhere", *PRODUCTS], k=rng.randrange(3))
        return {
            "brand": pick(BRANDS),
            "main_cat": pick(CATEGORIES),
            **{
                column: pick(HTML_TEXTS)
                for column in ("title", "sales_rank", "tech1", "tech2")
            },
            "description": pick([None, [], rng.choices(HTML_TEXTS, k=3)]),
            "also_buy": pick([None, related_ids, related_ids * 2]),
        }

    def make_review():
        return {
            "user_id": pick(USERS),
            "product_id": pick_product_id(),
            "helpful_votes": pick([0, 0, 1, 5, -2, 2**31 - 1]),
            "review_date": pick(DATES),
            **make_review_fields(),
        }

    def make_raw_review():
        reviewer = {
            "reviewer_id": pick([*USERS, "newcomer"]),
            "reviewer_name": pick(NAMES),
        }
        return {
            **reviewer,
            "asin": pick_product_id(),
            "vote": pick(VOTES),
            **make_review_fields(),
        }

    def make_raw_product():
        asin = pick([None, "B0NEW00000", *PRODUCTS[:30]])
        return {
            "asin": asin,
            "price": pick(RAW_PRICES),
            "similar_item": pick(HTML_TEXTS),
            **make_product_fields(),
        }

    product_ids = (
        [HOT_PRODUCT] * 3 + PRODUCTS + rng.choices(PRODUCTS, k=15) + ["unreviewed"]
    )
    products = [
        {"product_id": id_, "price": pick(PRICES), **make_product_fields()}
        for id_ in product_ids
    ]
    raw_reviews = [make_raw_review() for _ in range(600)]
    reviewers = dict.fromkeys((pick(USERS[:90]), pick(NAMES)) for _ in range(200))
    vectors = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(40)]
    invalid_vectors = [None, [], [1.0] * 63, [0.0] * 64]
    invalid_vectors += [
        [invalid_value] + [1.0] * 63 for invalid_value in (None, math.nan, math.inf)
    ]
    vectors += (
        [vectors[0]] * 14 + [[4 * value for value in vectors[1]]] + invalid_vectors
    )
    return {
        "reviews": add_sequential_ids(
            "review_id", [make_review() for _ in range(1500)]
        ),
        "products": add_sequential_ids("listing_id", products + products[5:8]),
        "reviewers": [
            {"user_id": user_id, "reviewer_name": name} for user_id, name in reviewers
        ],
        "raw_reviews": raw_reviews + raw_reviews[:40],
        "raw_products": add_sequential_ids(
            "line_no", [make_raw_product() for _ in range(150)]
        ),
        "review_lines": make_line_records([*REVIEW_LINES, *BAD_LINES, REVIEW_LINES[0]]),
        "product_lines": make_line_records([*PRODUCT_LINES, *BAD_LINES]),
        "stop_words": [
            {"word": word, "list_name": name}
            for name in STOP_WORDS
            for word in STOP_WORDS[name]
        ],
        "embeddings": add_sequential_ids(
            "vec_id", [{"embedding": vector} for vector in vectors]
        ),
    }
