-- Every message's text value.
SELECT value FROM click_stream
