-- uses: column_stand_ins, file_records
SELECT *, (SELECT count(*) FROM file_records WHERE file_id = judged.file_id AND recovered) AS record_count
FROM (
    SELECT
        file_id,
        coalesce(
            string_agg(stand_ins[1] || ' -> ' || wanted, ', ' ORDER BY wanted) FILTER (finding = 'renamed'), ''
        ) AS renamed_columns,
        coalesce(string_agg(wanted, ', ' ORDER BY wanted) FILTER (finding = 'empty'), '') AS empty_columns,
        coalesce(string_agg(wanted, ', ' ORDER BY wanted) FILTER (finding = 'ambiguous'), '') AS ambiguous_columns,
        coalesce(string_agg(wanted, ', ' ORDER BY wanted) FILTER (finding = 'missing'), '') AS missing_columns,
        bool_and(finding NOT IN ('ambiguous', 'missing')) AS recovered
    FROM column_stand_ins
    GROUP BY file_id
) AS judged
