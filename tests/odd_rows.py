"""Edge-case rows for testing boundary conditions. All rows, including the malformed log lines, are synthetic."""

from datetime import datetime

from tests.support import SITE, at, make_log_file_rows, log_line, request

# WIDE sorts before ASTRAL in UTF-8, but after it in UTF-16.
WIDE = "\N{FULLWIDTH TILDE}"
ASTRAL = "\N{COMPASS}"


def edge_case_requests() -> list[dict]:
    conversion_url = f"{SITE}/checkout/thanks"
    searches = [
        "a+B",
        "%20A%20%20b+",
        "%C3%84",
        "%E9",
        "%",
        "%+1",
        "%EF%BF%BD",
        "",
        "+",
        "a%2Bb",
        "x&q=y",
    ]
    user_agents = [
        "A/1 (X11; B/2) C/3.4 [D/5] Mobile",
        "(9) (Y) a/b/6 /7 E/x",
        "F/0(z]8 (open G/9",
        "mobile H/007\n",
    ]
    return [
        # Gaps equal to the session timeout, equal to it after truncating to milliseconds, and 1 ms over it.
        *(
            request(ts, "edge")
            for ts in (at(0), at(15), at(30, microseconds=900), at(45, milliseconds=1))
        ),
        *(
            request(at(minutes), "bridge", status=status)
            for minutes, status in ((0, 200), (10, 500), (20, 200))
        ),
        *(
            request(at(35, milliseconds=offset), "bridge", status=404 + offset)
            for offset in (0, 1)
        ),
        request(at(35), "bridge", elb_status_code=200, backend_status_code=503),
        *(
            request(at(0), "ties", url)
            for url in ("/b", "/a", "/a", f"/{WIDE}", f"/{ASTRAL}", "/a?x=1", "-", "?")
        ),
        *(
            request(at(minutes), client)
            for client in (WIDE, ASTRAL, 'a,"b"')
            for minutes in (0, 1)
        ),
        *(
            request(at(minutes), "endless", f"/p/{minutes % 7}")
            for minutes in range(0, 4000, 10)
        ),
        *(
            request(at(minutes), "overnight")
            for minutes in (-545, -540, -535, 895, 900)
        ),
        request(at(10), "late", delivered_at=at(days=3)),
        request(at(-10), "late", delivered_at=at(days=9)),
        *(request(at(minutes), "late") for minutes in (0, 20)),
        *(
            request(at(0), "punctual", delivered_at=at(60, microseconds=offset))
            for offset in (0, 1)
        ),
        request(at(days=2), "wrong-clock", delivered_at=at(days=-5)),
        *(
            request(at(seconds=n), "searcher", f"{SITE}/search?faq=1&q={text}")
            for n, text in enumerate(searches)
        ),
        *(request(at(5), "searcher", f"{SITE}/search?q=last") for _ in range(2)),
        *(
            request(at(0), "buyer", f"/p/1?utm_source={name}")
            for name in ("b", "a", "")
        ),
        *(
            request(at(hours=168, microseconds=offset), "buyer", conversion_url)
            for offset in (0, 0, 1)
        ),
        request(
            at(0), "instant", f"{conversion_url}?x=?utm_source=no&utm_source=(direct)"
        ),
        *(
            request(at(n // 2), "funnel", url)
            for n, url in enumerate(["/p/1", "/cart", "/checkout", conversion_url] * 12)
        ),
        *(
            request(at(0), f"chain-{n + offset}", f"/?vid=t{n}")
            for n in range(12)
            for offset in (0, 1)
        ),
        *(
            request(at(0), ip)
            for ip in (
                "010.001.002.003",
                "10.1.2.256",
                "10.1.2",
                "255.255.255.255",
                "0.0.0.0",
            )
        ),
        *(
            request(at(milliseconds=offset), "burst", status=404)
            for offset in (0, 1, 59_999, 60_000, 60_000)
        ),
        *(request(at(milliseconds=n * 60_500 + n % 2), "poller") for n in range(12)),
        request(at(899, seconds=30), "retry", status=502, delivered_at=at(days=8)),
        *(request(at(899, seconds=seconds), "retry") for seconds in (30, 90)),
        *(
            request(
                at(0),
                backend_ip="odd",
                status=99,
                backend_processing_time=seconds,
                user_agent=agent,
            )
            for seconds, agent in (
                (float("nan"), ""),
                (float("inf"), "-"),
                (-1.0, None),
                (None, "x"),
                (0.0, ""),
            )
        ),
        *(
            request(at(n), "gateway", user_agent=agent, elb="(all)")
            for n, agent in enumerate(("", "-", None))
        ),
        *(
            request(at(hours=n), "browsers", user_agent=agent)
            for n, agent in enumerate(user_agents)
        ),
    ]


def edge_case_log_rows() -> list[dict]:
    urls = [
        "/b",
        "/a,c",
        "/b",
        "/a\\",
        "/x---1",
        "/tab\there",
        f"/{WIDE}",
        f"/{ASTRAL}",
    ]
    urls += [
        "\tpadded\t",
        f"{ASTRAL}\0",
        "\0",
        "/\x85\N{LINE SEPARATOR}\N{ZERO WIDTH NO-BREAK SPACE}\uffff",
    ]
    lines = [
        *(
            log_line(at(days=8), client, url)
            for client in ('a,"b"', "#1", "2001:db8::1")
            for url in urls
        ),
        *(
            log_line(ts, "zones")
            for ts in ("2024-03-10T01:55:00", "2024-03-09T21:05:00.123456789-05:00")
        ),
        *(log_line(at(minutes), "bridge") for minutes in (10, -5)),
        *(
            log_line(ts, "zero-clock")
            for ts in ("0001-01-01T00:00:00Z", "0001-01-01T00:10:00Z")
        ),
        log_line(at(60, milliseconds=1), "edge"),
        log_line(
            statuses="+200 0200", sizes="x 99999999999999999999", times="1e-3 .5 NaN"
        ),
        log_line(statuses="200 2147483648"),
        log_line("2024-02-30T00:00:00Z"),
        log_line(request='"GET"'),
        "",
    ]
    return [
        *make_log_file_rows(900_001, lines, at(days=9)),
        *make_log_file_rows(900_002, lines, at(days=12), step=3),
        *make_log_file_rows(900_003, reversed(lines), at(days=14)),
    ]


def edge_case_reviews() -> list[tuple]:
    return [
        (900_001, "bridge", at(-5), None),
        (900_002, "#1", at(days=8), None),
        (900_003, "#1", at(0), None),
    ]


def edge_case_ip_blocks() -> list[tuple]:
    return [
        (900_001, -5, 2**40, "everything"),
        (900_002, 7, 3, "backwards"),
        (900_003, 2**32 - 1, 2**32 - 1, None),
    ]


def edge_case_events() -> list[tuple]:
    # These naive timestamps straddle New York's spring DST transition and the Unix epoch.
    timestamps = [
        datetime(2024, 3, 10, 1, 55),
        datetime(2024, 3, 10, 2, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
    ]
    valid_rows = [(1, ts, 900_001, None) for ts in (*timestamps, datetime(1970, 1, 1))]
    return [*valid_rows, (2, None, 900_001, "view"), (3, timestamps[0], None, "view")]
