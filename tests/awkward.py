"""Generate small random tables dense with edge cases that are rare in real data.

All data is synthetic, and the malformed lines and buffers are intentional. Values come from short lists, so ties,
duplicates and boundary values are common, and the data is skewed toward one probe, measurement, origin and block.
"""

import json
import math
import random
import struct
from datetime import datetime, timedelta
from ipaddress import IPv4Address

from tests.made_up import (
    DAY,
    HOUR,
    MARCH_1,
    b64,
    dns_message,
    dns_name,
    dns_question,
    dns_record,
)

_IPV4_ADDRESSES = [
    "240.1.0.0",
    "240.1.0.9",
    "240.1.255.255",
    "240.2.0.0",
    "240.002.0.1",
    "241.7.7.7",
    "0.0.0.0",
    "255.255.255.255",
]
_IPV6_ADDRESSES = [
    "3fff::1",
    "3FFF:0:0:0:0:0:0:0001",
    "3fff:1:2:3:4:5:240.1.0.9",
    "::",
    "3fff:20::",
    "3fff:1::ffff",
    "3fff::1%eth0",
]
_INVALID_ADDRESSES = [
    "",
    None,
    "n/a",
    "240.1.0.9 ",
    "240.1.0.9\n",
    "240.1",
    "256.1.0.9",
    "240.1.0.0009",
    "٢٤٠.1.0.9",
    "x" * 40,
]
_ROUTERS = [f"198.18.0.{host}" for host in range(1, 9)]
_RTTS = [
    0.0,
    0.0005,
    1.0005,
    2.5,
    2.675,
    10.0,
    10.25,
    11.0,
    12.125,
    900.0,
    -1.0,
    None,
    math.nan,
    math.inf,
]
_TYPES = ["ping"] * 10 + ["dns"] * 5 + ["traceroute"] * 4 + ["Ping", "http", "", None]
_STARTS = [
    MARCH_1 - 3 * DAY,
    MARCH_1,
    MARCH_1,
    MARCH_1,
    MARCH_1 + 5 * HOUR,
    MARCH_1 + DAY,
    0,
]
_OFFSETS = [
    -7201,
    -301,
    -300,
    -61,
    -60,
    -1,
    0,
    0,
    1,
    30,
    60,
    90,
    150,
    300,
    301,
    899,
    3599,
    3600,
    7200,
    14401,
]
_EPOCH = datetime(1970, 1, 1)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all the standard tables, keyed by table name."""
    generator = _RowGenerator(seed)
    table_specs = {
        "probe_results": (generator.result, 1500),
        "result_lines": (generator.line, 600),
        "summary_files": (generator.summary_file, 25),
        "fetch_requests": (generator.request, 40),
        "landed_files": (generator.landed_file, 40),
        "packet_lines": (generator.packet_line, 300),
        "geo_ranges": (generator.ipv4_range, 90),
        "geo_ranges6": (generator.ipv6_range, 40),
        "udp_latency": (generator.report, 2500),
        "unit_info": (generator.unit_entry, 40),
    }
    tables = {
        name: [make_row() for _ in range(count)]
        for name, (make_row, count) in table_specs.items()
    }
    return tables | {
        "msm_catalog": [
            generator.catalog_row(msm_id) for msm_id in (1, 2, 3, 4, 5, 8, 9, 10, 11)
        ]
    }


class _RowGenerator(random.Random):
    def one(self, *choices):
        return self.choice(choices)

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def some(self, make_item, max_items: int):
        return self.maybe(
            [self.maybe(make_item(), 0.04) for _ in range(self.randint(0, max_items))]
        )

    def moment(self) -> int:
        return self.choice(_STARTS) + self.choice(_OFFSETS)

    def origin(self) -> str | None:
        return self.choice(
            [_IPV4_ADDRESSES[1]] * 12
            + _IPV4_ADDRESSES
            + _IPV6_ADDRESSES
            + _INVALID_ADDRESSES
        )

    def result(self) -> dict:
        ts = self.moment()
        sent = self.one(3, 3, 10, 10, 16, 0)
        delay = self.one(0, 1, HOUR, DAY, 2 * DAY, 2 * DAY + 0.000001, 3 * DAY, -0.5)
        return {
            "file_name": self.one("a", "b", "c"),
            "fetched_at": _EPOCH
            + timedelta(seconds=max(ts, MARCH_1 - 4 * DAY))
            + timedelta(seconds=delay),
            "msm_id": self.one(1, 1, 1, 1, 2, 2, 3, 4, 5, 6, None),
            "prb_id": self.one(
                10, 10, 10, 10, 11, 11, 12, 13, -14, None, self.randint(20, 60)
            ),
            "ts": self.maybe(ts, 0.03),
            "msm_type": self.choice(_TYPES),
            "origin": self.origin(),
            "af": self.one(4, 4, 6, 6, None),
            "fw": self.one(4670, 4680, None),
            "lts": self.randint(-1, 9),
            "src_addr": self.one("10.0.0.2", None),
            "dst_addr": self.one(
                _IPV4_ADDRESSES[3],
                _IPV4_ADDRESSES[3],
                _IPV4_ADDRESSES[5],
                _IPV4_ADDRESSES[0],
                _ROUTERS[0],
                _ROUTERS[0],
                None,
            ),
            "ttl": self.one(55, None),
            "sent": self.maybe(sent),
            "rcvd": self.maybe(max(sent - self.one(0, 0, 0, 1, 1, 3, -1), 0)),
            "rtt_avg": self.choice([*_RTTS[:-2], 10.5, 10.5, 11.5, math.inf]),
            "rtt_min": self.choice(_RTTS),
            "rtt_max": self.choice(_RTTS),
            "packets": self.some(self.packet, 4),
            "hops": self.hops(),
            "resultset": self.maybe(self.some(self.attempt, 3), 0.6),
            **{
                field: value
                for field, value in self.attempt().items()
                if not field.endswith("addr")
            },
        }

    def packet(self) -> dict:
        return {
            "rtt": self.choice(_RTTS),
            "error": self.one(None, None, None, "unreachable"),
            "dup": self.one(None, None, None, 0, 1),
            "ttl": self.one(None, 54),
            "srcaddr": self.one(None, None, "10.0.0.3"),
        }

    def hops(self) -> list | None:
        def make_reply() -> dict:
            return {
                "addr": self.maybe(self.choice(_ROUTERS), 0.3),
                "rtt": self.choice([*_RTTS[3:], 5.0, 7.5]),
            }

        hop_numbers = [
            self.one(*[hop] * 8, hop + 1, 255, None)
            for hop in range(1, self.randint(1, 7))
        ]
        entries = [
            {
                "hop": hop,
                "error": self.one(None, None, "!H"),
                "replies": self.some(make_reply, 3),
            }
            for hop in hop_numbers
        ]
        return self.maybe([self.maybe(entry, 0.03) for entry in entries])

    def attempt(self) -> dict:
        def make_answer() -> dict:
            return {
                "name": self.one("id.server", "ID.Server", None),
                "type": self.one("TXT", "TXT", "A"),
                "rdata": self.one("a", "b", None),
            }

        result = {
            "abuf": self.buffer(),
            "answers": self.some(make_answer, 2),
            "rt": self.one(1.5, 20.0, None),
            "size": 80,
        }
        return {
            "dst_addr": self.one("241.0.0.53", None),
            "src_addr": self.one("10.0.0.4", None),
            "qbuf": self.maybe(self.buffer(), 0.5),
            "dns_result": self.maybe(result, 0.4),
            "dns_error": self.one(
                None,
                {},
                {"timeout": 5000},
                {"socket": "refused"},
                {"timeout": 1, "socket": "both"},
            ),
        }

    def buffer(self) -> str | None:
        pointer = b"\xc0\x0c"
        name = dns_name(self.one("a.example", "Caf\xe9.Example", "."))
        records = [
            dns_record(pointer, 1, bytes([240, 0, 0, self.randint(1, 2)])),
            dns_record(pointer, 1, b"\x01\x02\x03"),
            dns_record(
                b"\x03www" + pointer,
                28,
                b"\x3f\xff" + bytes(13) + b"\x01",
                ttl=2**32 - 1,
            ),
            dns_record(name, self.one(2, 5, 12), b"\x02ns" + pointer),
            dns_record(name, 5, b"\xff\xff"),
            dns_record(pointer, 15, b"\xff\x00\x04mail" + pointer),
            dns_record(
                pointer,
                6,
                pointer
                + b"\x04root"
                + pointer
                + struct.pack(">5I", 2**32 - 2, 1, 2, 3, 4),
            ),
            dns_record(
                pointer,
                16,
                self.one(
                    b"\x02ab\x00\x02\xc3\xa9",
                    b"\x01\xc3\x01\xa9",
                    b"\x01\xff",
                    b"\x05ab",
                    b"",
                ),
            ),
            dns_record(
                b"\0",
                41,
                b"\x00\x03\x00\x02n1",
                class_code=self.one(512, 65535),
                ttl=self.one(0, 0x8000, 0x1010000),
            ),
            dns_record(pointer, 65281, b"\xde\xad"),
        ]
        questions = [
            dns_question(name, self.one(1, 16, 255, 99))
            for _ in range(self.one(1, 1, 1, 2, 0))
        ]
        sections = (
            self.sample(records, self.randint(0, max_records))
            for max_records in (3, 1, 3)
        )
        message = dns_message(
            questions,
            *sections,
            message_id=self.getrandbits(16),
            flags=self.getrandbits(16),
        )
        pointer_loop = message[:12] + pointer + message[14:]
        truncated = message[: self.randrange(len(message))]
        encoded = [b64(message)] * 8 + [
            b64(message + b"tail"),
            b64(pointer_loop),
            b64(truncated),
        ]
        return self.choice(
            [
                *encoded,
                b64(message) + "=",
                b64(message)[:-1],
                b64(message) + "\n",
                "",
                None,
            ]
        )

    def line(self) -> dict:
        sent = self.one(3, 10, 16, 2000, 0)
        fields = {
            "msm_id": self.one(1, 1, 1, 2, 3, 6, 7),
            "prb_id": self.one(10, 10, 11, 12),
            "timestamp": self.moment(),
            "type": self.choice(_TYPES),
            "from": self.origin(),
            "af": self.one(4, 4, 6, 2**31),
            "lts": 5,
            "sent": sent,
            "rcvd": sent - self.one(0, 1, 1, -1),
            "avg": self.one(-1, 7, 1.0005, 2.675, 1e-4, 1e3),
            "result": self.one(
                [],
                [{"rtt": 1.5}, 3],
                {"abuf": self.buffer()},
                {"abuf": self.buffer()},
                "[1]",
            ),
            "resultset": self.one(
                None,
                None,
                None,
                [],
                [{"result": {"abuf": self.buffer()}}, None, {"result": 1}],
            ),
            "extra": {"from": "nested", "sent": 99},
            "SENT": 5,
        }
        for key in self.sample(list(fields), self.one(0, 0, 1, 2)):
            fields[key] = self.one(None, "3", 4, 2.5, True, [1], {"a": 1})
        del fields[self.choice(list(fields))]
        text = json.dumps(fields)
        encoded = json.dumps(text)
        well_formed = [text] * 20 + [
            f" {text}\t",
            encoded,
            json.dumps(f" {encoded} "),
            json.dumps(json.dumps(json.dumps(encoded))),
        ]
        malformed = [
            text[:-1],
            text[:25],
            text + "x",
            text + text,
            f"[{text}]",
            f"{text},{text}",
            encoded + "x",
            encoded[:-1],
        ]
        others = [
            "{}",
            "",
            " \t",
            None,
            "null",
            "17",
            '"words"',
            '""',
            "<html>",
            "{'sent': 3}",
        ]
        return {
            "file_name": self.one("a", "a", "b", f"f{self.randint(1, 99)}"),
            "line_text": self.choice(well_formed * 2 + malformed + others),
        }

    def catalog_row(self, msm_id: int) -> dict:
        start = MARCH_1 - self.one(4 * DAY, DAY + 1, 300, 0, -4 * DAY)
        is_typical = msm_id < 3
        return {
            "msm_id": msm_id,
            "msm_kind": self.maybe(
                {"id": 1, "name": self.one("ping", "dns", "dns", "traceroute", None)}
            ),
            "dst_name": (
                "a.example"
                if is_typical
                else self.one("A.example", "b,c", "", "\U0001f310", "～", None)
            ),
            "start_time": MARCH_1 - 3 * DAY if is_typical else self.maybe(start, 0.2),
            "stop_time": self.one(None, start - 1, start + 10, start + 3 * DAY),
            "interval_s": 60 if is_typical else self.one(240, 1, 0, None),
            "msm_status": self.maybe({"id": 2, "name": "Running"}),
        }

    def summary_file(self) -> dict:
        def make_entry() -> str:
            summary = {
                "type": self.one({"name": "ping"}, {"name": 4}, "ping", None),
                "dst_name": self.one("new.example", 5, None),
                "start_time": self.one(self.moment(), "1", 1.5),
                "status": self.one({"name": "Stopped"}, []),
            }
            key = self.one("1", "01", "2", "3", "6", "77", "x1", "-1", "1" * 19, "")
            return f'"{key}": {json.dumps(self.one(summary, summary, summary, {}, None, 3, "{}"))}'

        body = "{" + ",\n".join(make_entry() for _ in range(self.randint(0, 4))) + "}"
        return {
            "saved_at": datetime(2016, 3, self.one(1, 2)),
            "body": self.one(
                *[body] * 8,
                f" {body}\n",
                body[:-1],
                body + body,
                f"[{body}]",
                json.dumps(body),
                "",
                None,
            ),
        }

    def request(self) -> dict:
        def make_line() -> str:
            msm_id = self.randint(1, 12)
            listing = json.dumps(
                {
                    "measurements": self.one(
                        [msm_id, 1, 1], [msm_id, "2", 3.5, None, [4], -5], 6, []
                    )
                }
            )
            return self.one(
                f"{msm_id}",
                f" 00{msm_id}\t",
                listing,
                listing[:-1],
                listing + "x",
                "+1",
                "1x",
                "9" * 19,
                "",
                "{}",
            )

        start = MARCH_1 + self.one(-2 * DAY, -1, 0, 61)
        return {
            "start_time": start,
            "end_time": self.one(
                None,
                start - 1,
                start - 2 * DAY,
                start + DAY,
                start + DAY + 1,
                start + 9 * DAY,
            ),
            "id_list": self.maybe(
                "".join(
                    make_line() + self.one("\n", "\r\n")
                    for _ in range(self.randint(0, 5))
                )
            ),
        }

    def landed_file(self) -> dict:
        stamp = self.one(
            "2016-02-27",
            "2016-02-29",
            "2016-03-01",
            "2016-03-01-00-00",
            "2016-03-02-07-30",
            "2016-02-30",
        )
        name = f"{stamp}_{self.one('ping', 'unknown')}.{self.one(1, 2, 3, 4, '06')}"
        path = f"/data/results/2016/03/{self.one(name, name, name, name + '._COPYING_', 'x' + name, 'notes.txt')}"
        return {
            "file_path": path,
            "size_bytes": self.one(0, 10, 20),
            "modified_at": datetime(2016, 3, 3),
        }

    def packet_line(self) -> dict:
        counts = ["3"] * 9 + [
            "0",
            "+2",
            "-1",
            " 7 ",
            "None",
            "1.0",
            "",
            "9" * 12,
            "9" * 13,
            "\t4",
        ]
        values = [
            self.one("10", "240.1", "None", "a b ", ""),
            *self.choices(counts, k=self.one(2, 2, 2, 2, 1, 3)),
        ]
        line = self.one("", "", " ") + "\t".join(values) + self.one("", "", "\t", " \r")
        return {
            "task_file": self.one("by_probe/1", "by_probe/2/x", "by_prefix/1", "loose"),
            "line_text": line,
        }

    def database_file(self) -> str:
        databases = [
            "city.2016-3-2.dat",
            "other.2016-03-02.dat",
            "city.2016-2-29.dat",
            "city.2015-12-1.dat",
        ]
        return self.choice(
            databases * 2
            + ["city.2016-13-1.dat", "city.2017-2-30.dat", "city.2018-1-1.tmp"]
        )

    def ipv4_range(self) -> dict:
        base_addr = int(IPv4Address(self.choice(_IPV4_ADDRESSES).replace(".002", ".2")))
        return {
            "db_file": self.database_file(),
            "lo": base_addr - self.one(0, 0, 5, -1, 70000),
            "hi": base_addr + self.one(0, 0, 8, -1, 70000),
            "country_code": self.one("XA", "XB", "XC", None),
            "region_name": self.one("North", "Süd", None),
            "city": self.one("Aton", "Beton", None),
            "latitude": self.maybe(self.uniform(-80, 80)),
            "longitude": self.maybe(self.uniform(-179, 179)),
        }

    def ipv6_range(self) -> dict:
        bounds = [
            "::1",
            "3fff::",
            "3FFF::1",
            "3fff::2",
            "3fff:1::ffff",
            "3fff:1:3::",
            "3fff:1f:ffff::",
            "4000::",
            "unknown",
        ]
        lo_index = self.randrange(len(bounds))
        return {
            "db_file": self.database_file(),
            "lo_addr": bounds[lo_index],
            "hi_addr": bounds[(lo_index + self.one(0, 1, 1, 2, -1)) % len(bounds)],
            "country_code": self.one("XA", "XB", None),
        }

    def report(self) -> dict:
        typical_time = datetime(2013, 1, 1) + timedelta(
            hours=self.randint(-20, 50), seconds=self.one(0, 1800, 3599)
        )
        boundary_times = [
            datetime(2011, 1, 1),
            datetime(2013, 12, 31, 23, 59, 59),
            datetime(2014, 1, 1),
            datetime(2013, 3, 10, 2, 30),
        ]
        return {
            "unit_id": self.maybe(
                self.one(1, self.randint(1, 20), self.randint(1, 20)), 0.02
            ),
            "dtime": self.choice([typical_time] * 60 + boundary_times + [_EPOCH, None]),
            **{
                rtt: self.maybe(self.one(0, *range(9000, 90000, 7001)))
                for rtt in ("rtt_avg", "rtt_min", "rtt_max", "rtt_std")
            },
            "successes": self.maybe(self.one(0, 9, 71, 90, 100), 0.02),
            "failures": self.maybe(self.one(0, 0, 0, 0, 1, 10, 29, -1), 0.02),
        }

    def unit_entry(self) -> dict:
        return {
            "info_file": self.one(
                "units.2011.json",
                "units.2013.json",
                "units.draft.json",
                "old.units.2012.json",
            ),
            "unit_id": self.maybe(self.randint(1, 22)),
            "isp": self.one(
                "Aton Télécom", " ATON TÉLÉCOM ", "Beton", "Beton", "Beton\t", " ", None
            ),
            "technology": self.one("cable", "dsl", "fiber", None),
            "census_block": self.one("b1", "b1", "b1", "b2", "", None),
            "utc_offset": self.one(-5, -5, 0, 14, -30, None),
        }
