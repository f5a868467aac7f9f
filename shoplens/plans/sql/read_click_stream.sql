-- Every message's id and text value.
SELECT msg_id, value FROM click_stream
