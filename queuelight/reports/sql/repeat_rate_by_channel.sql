SELECT s.channel, present(r.customer_id) AS identified, count(*) AS contacts,
    count(*) FILTER (is_repeat = 1) AS repeats, count(*) FILTER (is_recontact = 1) AS recontacts,
    count(*) FILTER (s.voice_to_chat = 1) AS voice_to_chat, count(*) FILTER (s.chat_to_voice = 1) AS chat_to_voice,
    repeats / count(*) AS repeat_rate, recontacts / count(*) AS recontact_rate
FROM repeat_contacts r
JOIN channel_switches s ON s.contact_id IS NOT DISTINCT FROM r.contact_id
GROUP BY 1, 2
