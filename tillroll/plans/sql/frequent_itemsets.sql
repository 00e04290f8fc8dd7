SELECT item_ids, len(item_ids)::INTEGER AS set_size, baskets FROM frequent_sets
