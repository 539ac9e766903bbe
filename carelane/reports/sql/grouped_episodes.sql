-- uses: rt_episode_treatments rt_episode_tumour_group
-- The treatments of each episode, with its tumour group.
SELECT episode.*, tumour_group
FROM rt_episode_treatments episode
JOIN rt_episode_tumour_group coded ON episode.rt_referral_date = coded.rt_referral_date
    AND episode.r_number IS NOT DISTINCT FROM coded.r_number
