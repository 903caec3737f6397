"""Generate random input tables that satisfy only the constraints guaranteed by the real data.

IDs are sampled from small pools to produce duplicate keys, orphaned foreign keys and tied
timestamps. All data is synthetic, including the deliberately malformed numbers and JSON.
"""

import json
from random import Random

from ledgerloom.functions.times import DAY, HOUR, shift_hour
from ledgerloom.settings import RUN_HOUR
from tests.building import LEDGER_NOW, NOW, listed, to_utc_datetime

ISSUERS = ["rA", "ra", "rB", "rC", "rD", "rÉ", " rA", "rUntracked"]
ACCOUNTS = ["rA", "ra", "rB", "ann", "Ann", "bo", "cy", "di", "é", "zed"]
TAXONS = [0, 1, 1, 7, 2**32 - 1, None]
TOKENS = [f"T{number}" for number in range(40)]
HANDLES = ["Alpha", "alpha", "BETA", "gamma", "Straße", "nobody"]
NAMES = [
    "Plain",
    'a, "b"',
    "\ttwo\nlines\r\n",
    " Žé 星 ",
    "back\\slash",
    "#1",
    "",
    " ",
    None,
]
CURRENCIES = [
    "USD",
    "usd",
    "FAD",
    "576F62C3A9" + "00" * 15,
    "03FF" + "9C" * 18,
    "00" * 20,
    None,
]
AMOUNTS = [
    "0",
    "0.0",
    "9",
    "10",
    "100",
    " 25 ",
    "+7",
    "-3",
    "2.5",
    ".5",
    "1e3",
    "15E-1",
    "4e-7",
]
INVALID_AMOUNTS = [
    None,
    None,
    "",
    "None",
    "NaN",
    "Infinity",
    "1_000",
    "0x10",
    "1d",
    "9e80",
    "1 2",
]
INVALID_RESPONSE_BODIES = [
    None,
    "",
    "<html>down</html>",
    "null",
    "[]",
    '{"error": "no"}',
    "{'pairs': []}",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Return generated rows for every input table, keyed by table name."""
    generator = _MarketGenerator(seed)
    return {
        "nft_offers": generator.with_repeats([generator.offer() for _ in range(700)]),
        "offer_changes": generator.with_repeats(
            [generator.change(number) for number in range(250)]
        ),
        "nft_accepts": generator.with_repeats(
            [generator.accept(number) for number in range(150)]
        ),
        "nft_cancels": generator.with_repeats(
            [generator.cancel(number) for number in range(25)]
        ),
        "nft_burns": generator.with_repeats(
            [generator.burn(number) for number in range(12)]
        ),
        "issuer_sheet": [generator.sheet_row(number) for number in range(14)],
        "token_dumps": [generator.page(number) for number in range(45)],
        "collection_snapshots": [
            generator.line(number) for number in generator.sample(range(900), 400)
        ],
        "price_objects": generator.price_objects(),
        "social_posts": generator.with_repeats(
            [generator.post(number // 2, number % 2) for number in range(400)]
        ),
        "api_responses": [generator.response(number) for number in range(500)],
        "id_lists": generator.id_lists(),
    }


class _MarketGenerator(Random):
    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def maybe(self, value: object, probability: float = 0.9) -> object:
        return value if self.random() < probability else None

    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{self.randrange(cardinality)}"

    def token(self) -> str:
        return TOKENS[0] if self.random() < 1 / 3 else self.choice(TOKENS)

    def date(self) -> int:
        hours_ago = self.choice(
            [-30, 0, 1, 24, 48, 167, 168, 300, 719, 720, 2160, 2200]
        )
        return LEDGER_NOW - hours_ago * HOUR + self.choice([-1, 0, 0, 1, 1800])

    def amount(self) -> str | None:
        return self.choice(
            [
                self.choice(AMOUNTS),
                self.choice(INVALID_AMOUNTS),
                str(self.randrange(10**7)),
            ]
        )

    def offer(self) -> dict:
        date = self.date()
        return {
            "offer_index": self.choice([None, "", *[self.key("I", 300)] * 18]),
            "tx_hash": self.key("H", 550),
            "account": self.choice(ACCOUNTS),
            "nft_token_id": self.choice(
                [self.token(), self.token(), self.key("T", 200)]
            ),
            "issuer": self.maybe(self.choice(ISSUERS)),
            "taxon": self.choice(TAXONS),
            "is_sell_offer": self.random() < 0.6,
            "amount": self.amount(),
            "currency": self.choice(["", self.choice(CURRENCIES)]),
            "amount_issuer": self.choice(["rX", "rY", None]),
            "xrp_amount": self.maybe(self.amount(), 0.85),
            "ledger_date": self.choice(
                [None, "", f"{date}.0", f" +{date} ", *[str(date)] * 12]
            ),
            "accept_offer_hash": self.maybe(
                self.choice(["", *[self.key("A", 170)] * 30]), 0.4
            ),
            "cancel_offer_hash": self.maybe(self.key("C", 30), 0.2),
            "destination": self.maybe(self.choice(ACCOUNTS), 0.2),
            "memos": self.maybe(self.key("M", 9), 0.5),
        }

    def change(self, number: int) -> dict:
        return {
            **self.offer(),
            "tx_hash": f"H{self.randrange(470, 600)}",
            "change_id": number * 3 - 20,
            "op": self.choice(["INSERT", "UPDATE", "UPDATE"]),
            "changed_at": to_utc_datetime(NOW + self.randrange(DAY) + 0.75),
            "old_accept_offer_hash": self.maybe(self.key("A", 170), 0.3),
        }

    def transaction(self) -> dict:
        return {"account": self.choice(ACCOUNTS), "ledger_date": self.date()}

    def accept(self, number: int) -> dict:
        offer_indexes = {
            side: self.choice([None, "", self.key("I", 330), self.key("I", 330)])
            for side in ("buy_offer", "sell_offer")
        }
        return {"accept_hash": f"A{number}", **offer_indexes, **self.transaction()}

    def cancel(self, number: int) -> dict:
        return {"cancel_hash": f"C{number + 8}", **self.transaction()}

    def burn(self, number: int) -> dict:
        token_id = self.choice([*TOKENS[30:36], "unknown"])
        return {
            "burn_hash": f"B{number}",
            "nft_token_id": token_id,
            **self.transaction(),
        }

    def sheet_row(self, number: int) -> dict:
        url = f"https://social.example/{self.choice(HANDLES)}{self.choice(['', '', '/', '?x=1'])}"
        return {
            "sheet_row": 20 - number,
            "issuer_account": self.choice([*ISSUERS[:-1], "rIdle", None]),
            "taxon": self.maybe(self.choice(TAXONS), 0.4),
            "project_name": self.choice(NAMES),
            "website_url": self.choice(["https://site.example", "", None]),
            "twitter_url": self.choice([url, url, "bare", None]),
        }

    def page(self, number: int) -> dict:
        nfts = [
            {
                "nft_token_id": self.token(),
                "issuer": self.maybe(self.choice(ISSUERS)),
                "token_owner": self.maybe(
                    self.choice([*ACCOUNTS, self.key("owner", 9)])
                ),
                "taxon": self.choice(TAXONS),
                "token_sequence": self.maybe(1),
                "uri": self.choice(["AB", "", None]),
            }
            for _ in range(self.choice([0, 3, 10, 80]))
        ]
        return {
            "page_id": number,
            "hour_key": shift_hour(RUN_HOUR, self.choice([0, 0, -1, -24, -168])),
            "issuer": self.choice(ISSUERS),
            "nfts": self.maybe(nfts, 0.85),
        }

    def line(self, number: int) -> dict:
        boundary_hours = [1, 2, 24, 25, 169, 672, 673, 720, 721]
        hours_ago = self.choice([*boundary_hours, *self.sample(range(1, 60), 20)])
        prices = [
            0.0,
            800.0,
            801.0,
            803.0,
            20000.0,
            20001.0,
            20535.0,
            0.8,
            0.801,
            -4.5,
            1e17,
        ]
        price_columns = (
            "pricexrp",
            "floor_price_xrp",
            "mid_price_xrp",
            "max_buy_offer_xrp",
            "market_cap",
        )
        count_columns = (
            "volume",
            "supply",
            "circulation",
            "holder_count",
            "tokens_held",
        )
        return {
            "line_id": number,
            "hour_key": shift_hour(RUN_HOUR, -hours_ago),
            "issuer": self.choice(ISSUERS),
            "project_name": self.choice(NAMES),
            "website": self.choice(["https://site.example", "", None]),
            "twitter": self.choice([*HANDLES[:-1], "", None]),
            **{name: self.choice(prices) for name in price_columns},
            **{name: self.randrange(5) for name in count_columns},
        }

    def damaged(self, payload: object) -> str | None:
        body = json.dumps(payload, indent=self.choice([None, 2]))
        return self.choice(
            [*[body] * 12, body[:-2], f"{body} x", self.choice(INVALID_RESPONSE_BODIES)]
        )

    def with_odd_values(self, payload: dict) -> dict:
        mixed_type_values = [None, 5, 1.5, "7", True]
        return {
            key: value if self.random() < 0.9 else self.choice(mixed_type_values)
            for key, value in payload.items()
            if self.random() < 0.96
        }

    def price_objects(self) -> list[dict]:
        bodies_by_key = {}
        for _ in range(600):
            hour = shift_hour(RUN_HOUR, -self.choice([0, 1, 2, 9, 23, 24, 25]))
            issuer = self.choice(ISSUERS)
            taxon = self.choice([*TAXONS, "01", "+1"])
            suffix = self.choice(
                ["price.json", "tokens/T.json", "taxons/1/x", "tokens/", "Tokens/a"]
            )
            key = self.choice(
                [*[f"{issuer}/{taxon}/{hour}.json"] * 4, f"{hour}/{issuer}/{suffix}"]
            )
            prices = {"floor_price": self.choice([0, 9, 2.5e6, 1e22]), "mid_price": 1}
            bodies_by_key[key] = self.damaged(self.with_odd_values(prices)) or ""
        return [
            {"object_key": key, "body": body} for key, body in bodies_by_key.items()
        ]

    def post(self, number: int, fetch_offset_seconds: int) -> dict:
        days_ago = self.choice([0, 1, 3, 7, 8, 14, 20])
        created_at = NOW - HOUR - days_ago * DAY + self.choice([-1, 0, 0, 0.5, 1, 5000])
        metrics = {
            name: self.maybe(self.randrange(9))
            for name in ("retweet_count", "like_count")
        }
        return {
            "post_id": number,
            "user_id": 1,
            "user_name": self.choice([*HANDLES, *["Alpha"] * 4]),
            "profile_image_url": self.choice(
                ["a/normal_abnormal.jpg", "a/Normal.png", "", None]
            ),
            "created_at": to_utc_datetime(created_at)
            .isoformat("T", "milliseconds")
            .replace("+00:00", "Z"),
            "post_text": self.choice(NAMES),
            "public_metrics": self.maybe(metrics),
            "fetched_at": to_utc_datetime(NOW + fetch_offset_seconds),
        }

    def book(self) -> dict:
        def generate_offers() -> list | None:
            amounts = [
                "12",
                {"currency": "USD", "issuer": "rX", "value": "1e-3"},
                {"value": "2"},
            ]
            offers = [
                {
                    "OfferID": self.maybe(self.key("I", 120)),
                    "NFTokenID": self.maybe(self.token()),
                    "Amount": self.choice([*amounts, None, 5]),
                }
                for _ in range(self.randrange(5))
            ]
            return self.maybe(offers)

        tokens = [
            {"buy": generate_offers(), "sell": generate_offers()}
            for _ in range(self.randrange(4))
        ]
        return {
            "data": {
                "offers": self.maybe([self.with_odd_values(token) for token in tokens])
            }
        }

    def response(self, number: int) -> dict:
        address = self.key("r", 40)
        quote = self.with_odd_values(
            {"price_mid": self.choice([0.23, 2, 0.00005, 1e-7, 1e9])}
        )
        tx_result = {
            "Account": self.choice(ACCOUNTS),
            "NFTokenID": self.token(),
            "date": self.date(),
            "error": self.maybe("txnNotFound", 0.2),
            "meta": self.choice([{}, {"offer_id": self.maybe(self.key("I", 300))}]),
        }
        string_fields = (
            "xAddress",
            "service",
            "username",
            "verified_domain",
            "ledger_info",
        )
        details = {"inception": 1, "initial_balance": 2**40, "genesis": False}
        details = self.with_odd_values(
            {**details, **{key: self.choice(NAMES) for key in string_fields}}
        )
        currency_code = self.choice(["USD", "usd", "FAD", "Wobé", "", CURRENCIES[4]])
        endpoint, key, payload = self.choice(
            [
                (
                    "ticker",
                    f"{currency_code}.{self.choice(['rX', 'rY'])}",
                    {"pairs": [quote, quote]},
                ),
                ("tx", self.key("H", 90), {"result": self.with_odd_values(tx_result)}),
                (
                    "address",
                    self.key("r", 40),
                    {"address": self.maybe(address), **details},
                ),
                ("offer_detail", self.key("I", 130), {"offerIndex": number}),
                (
                    "project_offers",
                    f"{self.choice(ISSUERS)}/{self.choice(TAXONS)}",
                    self.book(),
                ),
            ]
        )
        return {
            "response_id": number,
            "endpoint": endpoint,
            "request_key": key,
            "fetched_at": to_utc_datetime(
                NOW - (500 - number) // 20 * DAY + number // 10 % 2 / 2
            ),
            "http_status": self.choice([*[200] * 9, 502]),
            "body": self.damaged(payload),
        }

    def id_lists(self) -> list[dict]:
        list_specs = {
            "excluded_offers": ("I", 320, 40),
            "tx_hashes": ("H", 110, 100),
            "addresses": ("r", 50, 50),
            "loaded_addresses": ("r", 50, 8),
            "unrelated": ("H", 90, 5),
        }
        return [
            row
            for name, (prefix, cardinality, size) in list_specs.items()
            for row in listed(
                name, *[self.key(prefix, cardinality) for _ in range(size)]
            )
        ]
