"""Schema definitions for the JSON inputs and the standard tables."""

from pingloom.functions.strict_json import fields, shape_to_ddl

PACKET = fields(
    rtt="double", x="string", error="string", dup="int", ttl="int", srcaddr="string"
)
HOP_REPLY = fields(
    addr=("from", "string"), rtt="double", ttl="int", size="int", x="string"
)
HOP = fields(hop="int", error="string", replies=("result", [HOP_REPLY]))
DNS_ERROR = fields(timeout="int", socket="string")
DNS_RESULT = fields(
    id=("ID", "int"),
    qdcount=("QDCOUNT", "int"),
    ancount=("ANCOUNT", "int"),
    nscount=("NSCOUNT", "int"),
    arcount=("ARCOUNT", "int"),
    abuf="string",
    answers=[
        fields(
            name=("NAME", "string"), type=("TYPE", "string"), rdata=("RDATA", "string")
        )
    ],
    rt="double",
    size="int",
)
DNS_EXCHANGE = fields(
    qbuf="string", dns_result=("result", DNS_RESULT), dns_error=("error", DNS_ERROR)
)

COMMON_RECORD = fields(
    msm_id="bigint",
    prb_id="bigint",
    ts=("timestamp", "bigint"),
    msm_type=("type", "string"),
    msm_name="string",
    origin=("from", "string"),
    af="int",
    fw="int",
    lts="int",
    proto="string",
    src_addr="string",
    dst_addr="string",
    dst_name="string",
    packet_size=("size", "int"),
)
PING_RECORD = fields(
    step="int",
    ttl="int",
    sent="bigint",
    rcvd="bigint",
    dup="int",
    rtt_avg=("avg", "double"),
    rtt_min=("min", "double"),
    rtt_max=("max", "double"),
    packets=("result", [PACKET]),
)
DNS_RECORD = fields(
    **DNS_EXCHANGE,
    resultset=[fields(dst_addr="string", src_addr="string", **DNS_EXCHANGE)],
)
TRACEROUTE_RECORD = fields(endtime="bigint", paris_id="int", hops=("result", [HOP]))
RECORD = COMMON_RECORD | PING_RECORD | DNS_RECORD | TRACEROUTE_RECORD

# Measurement metadata returned by the measurement service, excluding the measurement ID.
MEASUREMENT_SUMMARY = fields(
    msm_kind=("type", fields(id="int", name="string")),
    dst_name="string",
    af="int",
    start_time="bigint",
    stop_time="bigint",
    interval_s=("interval", "int"),
    msm_status=("status", fields(id="int", name="string")),
    description="string",
)

TABLE_SCHEMAS = {
    "probe_results": f"result_id bigint, file_name string, fetched_at timestamp_ntz, {shape_to_ddl(RECORD)}",
    "result_lines": "line_id bigint, file_name string, line_text string",
    "msm_catalog": f"msm_id bigint, {shape_to_ddl(MEASUREMENT_SUMMARY)}",
    "summary_files": "file_id bigint, saved_at timestamp_ntz, body string",
    "fetch_requests": "request_id bigint, start_time bigint, end_time bigint, id_list string",
    "landed_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "service_responses": (
        "response_id bigint, msm_id bigint, slice_start bigint, http_status int, content_length bigint, body string"
    ),
    "packet_lines": "task_file string, line_text string",
    "geo_ranges": (
        "range_id bigint, db_file string, lo bigint, hi bigint, country_code string, country_name string, "
        "region_code string, region_name string, city string, postal_code string, latitude double, "
        "longitude double, area_code int, time_zone string, metro_code int"
    ),
    "geo_ranges6": (
        "range_id bigint, db_file string, lo_addr string, hi_addr string, country_code string, country_name string"
    ),
    "udp_latency": (
        "unit_id bigint, dtime timestamp_ntz, target string, rtt_avg bigint, rtt_min bigint, rtt_max bigint, "
        "rtt_std bigint, successes bigint, failures bigint"
    ),
    "unit_info": (
        "entry_id bigint, info_file string, unit_id bigint, isp string, technology string, state_code string, "
        "census_block string, utc_offset int, down_mbps double"
    ),
}
