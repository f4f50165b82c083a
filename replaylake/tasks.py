"""Task IDs of the daily run, as they appear in logs, reports and alerts."""

INDEX_TASK = "retrieve_match_list"
MATCH_PAGE_TASK = "retrieve_match_more_info"
DEMO_LINK_TASK = "retrieve_match_demo_url"
DOWNLOAD_TASK = "download_demos"
LOAD_TASK = "save_to_db"
FINAL_TASK = "clean_up"
