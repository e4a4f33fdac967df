SELECT sheet_id, expediente, keywords FROM search_hits
