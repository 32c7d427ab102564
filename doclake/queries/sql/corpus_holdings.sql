SELECT business_unit, regulatory_domain, count(DISTINCT document_id) AS document_count,
       count(*) AS version_count, count(*) FILTER (extraction_status = 'failure') AS unreadable_count,
       sum(page_count)::BIGINT AS page_count, sum(section_count)::BIGINT AS section_count
FROM landed_versions JOIN file_summaries USING (file_name) JOIN current_manifest USING (document_id)
GROUP BY ALL
