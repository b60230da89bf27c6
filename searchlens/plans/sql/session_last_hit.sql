SELECT fullvisitorid, visitid, date, shard_name, list_max(list_transform(hits, lambda x: x.hitNumber)) AS last_hit FROM s
