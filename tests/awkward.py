"""Synthetic tables covering the edge cases that their schemas allow.

The ratings are heavily skewed towards one movie, one user and one duplicated row. IDs span the full 64-bit
range, timestamps include pre-1970 and out-of-range values, and titles and genres are deliberately malformed.
"""

import random

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
FEED_START, DAY = 1_609_459_200, 86_400

_GENRE_LISTS = [
    None,
    "",
    "Spy",
    "spy",
    "Spy|Spy",
    "Farce||Spy",
    " Farce|Féerie",
    "Caper|Fable|Nature",
    "Fable|Caper",
]
_EDGE_CASE_TITLES = [
    None,
    "No Year",
    "Range (1990-1995)",
    "Padded (1984) ",
    "Catch 22",
    "２０００ (２００１)",
    "Twin (1999)",
]


def _movies(rng: random.Random) -> list[tuple]:
    movie_ids = [SMALLEST, LARGEST, 0, *(2**62 + i for i in range(117))]
    titles = [
        *_EDGE_CASE_TITLES,
        "Twin (1999)",
        *(f"Film {i} ({rng.randint(1930, 2015)})" for i in range(len(movie_ids))),
    ]
    return [
        (movie_id, title, rng.choice(_GENRE_LISTS))
        for movie_id, title in zip(movie_ids, titles)
    ]


def _generate_ratings(
    rng: random.Random, movie_ids: list[int], n: int, min_ts: int, max_ts: int
) -> list[tuple]:
    user_ids = [LARGEST, SMALLEST, 0, *(2**62 + i for i in range(n // 3))]
    hot_user, hot_movie = user_ids[0], movie_ids[7]

    def make_row(user_id: int | None, movie_id: int | None) -> tuple:
        rating = (
            rng.choice([None, float("nan"), -1.0, 5.5, 3.3])
            if rng.random() < 0.05
            else rng.randint(1, 10) / 2
        )
        edge_case_timestamps = [None, 0, -DAY - 1, LARGEST, SMALLEST]
        ts = (
            rng.choice(edge_case_timestamps)
            if rng.random() < 0.05
            else rng.randint(min_ts, max_ts)
        )
        return user_id, movie_id, rating, ts

    rows = [
        make_row(
            rng.choice([None, *user_ids[:60]]), rng.choice([None, 404, *movie_ids[:40]])
        )
        for _ in range(n // 3)
    ]
    rows += [make_row(rng.choice(user_ids), hot_movie) for _ in range(n // 4)]
    rows += [make_row(hot_user, rng.choice(movie_ids[:-5])) for _ in range(n // 4)]
    rows += [(user_ids[1], movie_ids[1], 4.0, min_ts)] * (n // 6)
    rng.shuffle(rows)
    return rows


def _generate_deliveries(
    rng: random.Random, movie_ids: list[int]
) -> dict[str, list[tuple]]:
    """Generate deliveries with tied and week-boundary timestamps, conflicting duplicates, and one hot event ID."""

    def random_delivery_ts(max_days: int) -> int:
        return FEED_START + DAY * rng.randint(-1, max_days) + rng.choice([-1, 0, 0, 1])

    ratings = _generate_ratings(rng, movie_ids, 6000, FEED_START, FEED_START + 10 * DAY)
    event_ids = [
        LARGEST if rng.random() < 0.2 else rng.randrange(-5000, 5000) for _ in ratings
    ]
    feed = [
        (i, event_id, *row, FEED_START, random_delivery_ts(19))
        for i, (event_id, row) in enumerate(zip(event_ids, ratings), -9)
    ]
    requests = [
        (i, user, movie, ts, random_delivery_ts(22))
        for i, (user, movie, _, ts) in enumerate(rng.sample(ratings, 3000))
    ]
    return {"feed_deliveries": feed, "request_deliveries": requests}


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    movies = _movies(rng)
    movie_ids = [movie[0] for movie in movies]
    ratings = _generate_ratings(rng, movie_ids, 1500, 400_000_000, FEED_START)
    live_ratings = [
        *_generate_ratings(rng, movie_ids, 400, FEED_START, FEED_START + 10 * DAY),
        (77, movie_ids[3], 2.0, FEED_START),
    ]
    delays = [0, 5, -60, DAY, DAY + 1, 6 * DAY]
    feed = [
        (
            event_id,
            *row,
            (
                row[3] + rng.choice(delays)
                if row[3] is not None and abs(row[3]) < 2**40
                else FEED_START
            ),
        )
        for event_id, row in zip([SMALLEST, *range(len(live_ratings))], live_ratings)
    ]
    requests = [
        (
            request_id,
            user_id,
            movie_id,
            ts if ts in (None, SMALLEST, LARGEST) else ts - rng.choice(delays),
        )
        for request_id, (user_id, movie_id, _, ts) in enumerate(
            rng.sample(live_ratings, 150)
        )
    ]
    updates = [
        (
            i,
            rng.choice([None, 404, *movie_ids[:12]]),
            f"Cut {i} (2001)",
            None,
            rng.random() < 0.3,
            rng.randint(0, 4),
        )
        for i in range(60)
    ]
    return {
        "movies": movies,
        "ratings": ratings,
        "holdout_ratings": [
            *_generate_ratings(rng, movie_ids, 300, 400_000_000, FEED_START),
            *ratings[:20],
            (5, 6, 3.0, 0),
        ],
        "rating_feed": feed + rng.sample(feed, 60),
        "score_requests": requests,
        **_generate_deliveries(random.Random(8), movie_ids),
        "movie_updates": updates + updates[::7],
        "report_titles": [
            (title, chart)
            for title in ("Twin (1999)", "Twin (1999)", "No Year", "Absent")
            for chart in ("averages", "ageing")
        ],
    }
