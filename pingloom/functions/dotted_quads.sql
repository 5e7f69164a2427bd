-- Every dotted quad among the archive's origins and destinations, with its 32-bit value.
SELECT address, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS number
FROM (
    SELECT address, try_cast(string_split(address, '.') AS BIGINT[]) AS octets
    FROM (SELECT origin AS address FROM probe_results UNION SELECT dst_addr FROM probe_results)
    WHERE regexp_full_match(address, '\d{1,3}(\.\d{1,3}){3}')
)
WHERE list_max(octets) <= 255
