SELECT chunk_id, document_id, c.business_unit AS old_unit, coalesce(m.business_unit, old_unit) AS new_unit,
       c.sensitivity_level AS old_level,
       if(list_contains($LEVELS, m.sensitivity_level),
          $LEVELS[greatest(level_rank, list_position($LEVELS, m.sensitivity_level))], old_level) AS new_level
FROM served_chunks c JOIN normalize_metadata m USING (document_id)
WHERE old_unit IS DISTINCT FROM new_unit OR old_level IS DISTINCT FROM new_level
