-- uses: stream_event_enrich
-- When all the metadata has landed before the events, following it changes nothing.
FROM stream_event_enrich
