SELECT * FROM opportunities WHERE (('0x' || substr(md5('sample' || ':' || opportunity_id), 1, 8))::BIGINT % 10000) < 500
