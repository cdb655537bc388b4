SELECT
    batch_id, source_file, transaction_id,
    sha256(amount || '||' || array_to_string(
        list_transform(texts[2:6], lambda text: if(text = '-0.0', '0.0', text)), '||'
    )) AS pattern_key
FROM valid_rows
