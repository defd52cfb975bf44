SELECT post_id, platform, likes, comments, followers, impressions, reach, saves FROM ${network_counters}
