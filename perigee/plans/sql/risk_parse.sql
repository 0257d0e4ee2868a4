SELECT fetch_id, id, reason, risk.method, risk.ip, risk.energy FROM checked_lookups
