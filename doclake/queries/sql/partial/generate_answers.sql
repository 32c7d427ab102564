SELECT query_id, passage_count FROM build_prompts
