-- uses: routed_messages
SELECT topic, partition_no, offset_no, outcome FROM routed_messages
