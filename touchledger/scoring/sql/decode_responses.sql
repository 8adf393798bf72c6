SELECT response_id, item_no, request_id, conversion_id, session_id, ihc FROM reply_item
