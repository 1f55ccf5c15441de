{{clean_responses}}
