-- uses: checked_messages
SELECT topic, partition_no, offset_no, arrived_at, value, reason FROM checked_messages WHERE reason <> 'ignored'
