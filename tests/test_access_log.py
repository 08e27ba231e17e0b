import gzip
import random
import re
from datetime import UTC, datetime

import pytest

from footfall.sources.access_log import log_hits, parse_log, read_log
from tests.support import SITE, START, make_df, log_line, ms

# Synthetic malformed lines, each paired with the first validation rule it fails.
REJECTED_CASES = {
    "empty": ("", "shape"),
    "no backend": (log_line(backend="-"), "shape"),
    "no host": (log_line(endpoint=":80"), "shape"),
    "no port": (log_line(endpoint="1.1.1.1:"), "shape"),
    "quote in agent": (log_line(agent='"a"b"'), "shape"),
    "quote in request": (log_line(url='/a" "b'), "shape"),
    "glued quotes": (log_line().replace('" "', '""'), "shape"),
    "text after quote": (log_line(agent='"a"b'), "shape"),
    "cut in request": (log_line().partition("HTTP")[0], "shape"),
    "cut in agent": (log_line().partition("(test)")[0], "shape"),
    "sixteenth field": (log_line() + " extra", "shape"),
    "trailing space": (log_line() + " ", "shape"),
    "leading space": (" " + log_line(), "shape"),
    "vertical tab": (log_line(elb="a\vb"), "shape"),
    "many colons": (
        log_line(endpoint=":" * 20_000, backend=":" * 20_000, tls="cut"),
        "shape",
    ),
    "words": (log_line("not-a-time"), "timestamp"),
    "date only": (log_line("2024-01-01"), "timestamp"),
    "no such day": (log_line("2023-02-29T00:00:00Z"), "timestamp"),
    "hour 24": (log_line("2024-01-01T24:00:00Z"), "timestamp"),
    "leap second": (log_line("2016-12-31T23:59:60Z"), "timestamp"),
    "ten digits": (log_line("2024-01-01T00:00:00.1234567890Z"), "timestamp"),
    "offset too far": (log_line("2024-01-01T00:00:00+18:01"), "timestamp"),
    "line separator": (log_line("2024-01-01T00:00:00Z\N{LINE SEPARATOR}"), "timestamp"),
    "time before url": (log_line("-", request='""', statuses="- -"), "timestamp"),
    "method only": (log_line(request='"GET"'), "url"),
    "two spaces": (log_line(request='"GET  / HTTP/1.1"', statuses="- -"), "url"),
    "dash": (log_line(statuses="200 -"), "status"),
    "fraction": (log_line(statuses="200.0 200"), "status"),
    "33 bits": (log_line(statuses="2147483648 200"), "status"),
    "other digits": (log_line(statuses="\N{ARABIC-INDIC DIGIT TWO}00 200"), "status"),
}
ACCEPTED_CASES = {
    "plain": (
        log_line(),
        {
            "time_ms": ms(START),
            "client_ip": "1.1.1.1",
            "client_port": 54635,
            "url": f"{SITE}/",
            "sent_bytes": 699,
        },
    ),
    "ipv6": (
        log_line(client="2001:db8::1"),
        {"client_ip": "2001:db8::1", "client_port": 54635},
    ),
    "final colon": (log_line(endpoint="a:b:"), {"client_ip": "a", "client_port": None}),
    "dashes": (
        log_line(request='"- - - "', agent='""', tls="- -"),
        {"url": "-", "user_agent": "", "ssl_cipher": "-"},
    ),
    "quotes outside": (
        log_line(elb='"', tls='a" "b'),
        {"elb": '"', "ssl_cipher": 'a"', "ssl_protocol": '"b'},
    ),
    "no-break space": (
        log_line(elb="a\N{NO-BREAK SPACE}b"),
        {"elb": "a\N{NO-BREAK SPACE}b"},
    ),
    "unreadable": (
        log_line(sizes="1k 9223372036854775808"),
        {"received_bytes": None, "sent_bytes": None},
    ),
    "decimals": (
        log_line(times="-1 2.5E-2 1f"),
        {
            "request_processing_time": -1.0,
            "backend_processing_time": 0.025,
            "response_processing_time": None,
        },
    ),
    "offset": (log_line("2024-03-01T14:30:00+05:30"), {"time_ms": ms(START)}),
    "no zone": (
        log_line("2024-03-10T02:30:00"),
        {"time_ms": ms(datetime(2024, 3, 10, 2, 30, tzinfo=UTC))},
    ),
    "floored": (log_line("1969-12-31T23:59:59.999999999Z"), {"time_ms": -1}),
}


@pytest.fixture(scope="module")
def parsed(spark):
    lines_df = make_df(
        spark,
        [(line,) for line, _ in (REJECTED_CASES | ACCEPTED_CASES).values()],
        "log_line string",
    )
    return {row.log_line: row for row in parse_log(lines_df).collect()}


@pytest.mark.parametrize("case", REJECTED_CASES)
def test_malformed_line_reports_first_failed_rule(parsed, case):
    line, reason = REJECTED_CASES[case]
    assert parsed[line].reject_reason == reason


@pytest.mark.parametrize("case", ACCEPTED_CASES)
def test_valid_line_is_parsed_into_typed_columns(parsed, case):
    line, expected = ACCEPTED_CASES[case]
    assert parsed[line].reject_reason is None
    assert {name: parsed[line][name] for name in expected} == expected


def test_log_hits_filters_on_elb_and_backend_status(spark):
    status_pairs = ["200 200", "200 200", "200 500", "500 200", "304 304", "204 204"]
    lines_df = make_df(
        spark, [(log_line(statuses=pair),) for pair in status_pairs], "log_line string"
    )
    assert log_hits(lines_df).count() == 2
    assert log_hits(lines_df, statuses=(200, 304)).count() == 3


def test_plain_and_gzipped_files_yield_same_lines(spark, tmp_path):
    (tmp_path / "a.log").write_text("one\n\nthree")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(b"one\n\nthree"))
    assert sorted(
        row.log_line for row in read_log(spark, str(tmp_path)).collect()
    ) == sorted(["one", "", "three"] * 2)


def test_parser_matches_reference_regex_on_fuzzed_lines(spark):
    rng = random.Random(1)
    reference_regex = re.compile(
        r'\S+ \S+ (\S+):\S+ \S+:\S+(?: \S+){7} "([^"]*)" "([^"]*)" (\S+) (\S+)',
        re.ASCII,
    )
    # Use synthetic lines with very short fields so that random mutations often hit a delimiter.
    lines = set()
    while len(lines) < 5_000:
        line = 't e c:1 b:2 0 0 0 2 2 0 0 "G /" "a" x y'
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", " ", '"', ":", "\t", "z", '" "'])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.add(line)

    for row in parse_log(
        make_df(spark, [(line,) for line in lines], "log_line string")
    ).collect():
        match = reference_regex.fullmatch(row.log_line)
        assert (row.reject_reason == "shape") == (match is None), row.log_line
        if match:
            assert match.groups() == (
                row.client_ip,
                row.request,
                row.user_agent,
                row.ssl_cipher,
                row.ssl_protocol,
            )
